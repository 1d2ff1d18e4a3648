-- needs: watchlist
SELECT ticker, company_name, sector, score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label = 'STEALTH_ACCUMULATION' AND avg_value_20d >= 5e9
ORDER BY score DESC, ticker
LIMIT 20
