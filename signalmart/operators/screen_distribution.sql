-- needs: watchlist
SELECT ticker, company_name, sector, score, ret_20d_pct
FROM watchlist
WHERE signal_label = 'DISTRIBUTION'
ORDER BY score, ticker
LIMIT 20
