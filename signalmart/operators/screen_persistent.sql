-- needs: watchlist
SELECT ticker, company_name, score, persist_days_20d, ret_20d_pct
FROM watchlist
WHERE signal_label IN ('ACCUMULATION', 'STEALTH_ACCUMULATION')
ORDER BY persist_days_20d DESC, score DESC, ticker
LIMIT 20
