-- needs: watchlist
SELECT sector, signal_label, AVG(score) AS avg_score, AVG(ret_20d_pct) AS avg_ret_20d_pct
FROM watchlist
WHERE signal_label IN ('STEALTH_ACCUMULATION', 'ACCUMULATION')
GROUP BY sector, signal_label
