-- needs: watchlist
SELECT ticker, company_name, sector, signal_label, score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label IN ('STEALTH_ACCUMULATION', 'ACCUMULATION')
ORDER BY CASE WHEN signal_label = 'STEALTH_ACCUMULATION' THEN 0 ELSE 1 END, score DESC, ticker
LIMIT 20
