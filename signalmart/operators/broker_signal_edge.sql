-- needs: broker_scores
SELECT signal_label, COUNT(*) AS n_obs,
       AVG(CASE WHEN fwd_ret_20d > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
       AVG(CASE WHEN fwd_ret_20d > 0 THEN fwd_ret_20d END) AS avg_win,
       ABS(AVG(CASE WHEN fwd_ret_20d <= 0 THEN fwd_ret_20d END)) AS avg_loss
FROM broker_scores WHERE fwd_ret_20d IS NOT NULL
GROUP BY signal_label
