-- needs: scores, load_issuer_master
SELECT t.sector, s.signal_label, COUNT(*) AS n_obs,
       AVG(CASE WHEN s.fwd_ret_20d > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
       AVG(CASE WHEN s.fwd_ret_20d > 0 THEN s.fwd_ret_20d END) AS avg_win,
       ABS(AVG(CASE WHEN s.fwd_ret_20d <= 0 THEN s.fwd_ret_20d END)) AS avg_loss,
       AVG(s.fwd_ret_20d) AS avg_fwd_ret_20d
FROM scores s
LEFT JOIN (SELECT ticker,
                  CASE WHEN COUNT(*) = COUNT(sector) AND MIN(sector) = MAX(sector) THEN MIN(sector) END AS sector
           FROM load_issuer_master GROUP BY ticker) t ON t.ticker = s.ticker
WHERE s.fwd_ret_20d IS NOT NULL
GROUP BY t.sector, s.signal_label
