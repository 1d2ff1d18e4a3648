-- needs: watchlist, scores
SELECT r.ticker, w.ticker IS NOT NULL AS found, COALESCE(h.n, 0) AS history_rows,
       w.trade_date, w.score, w.signal_label
FROM (SELECT DISTINCT ticker FROM listed_stocks WHERE ticker IS NOT NULL) r
LEFT JOIN watchlist w ON w.ticker = r.ticker
LEFT JOIN (SELECT ticker, COUNT(*) AS n FROM scores GROUP BY ticker) h ON h.ticker = r.ticker
