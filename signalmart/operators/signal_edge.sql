-- needs: scores
SELECT s.signal_label, s.n_obs, s.win_rate, s.avg_win, s.avg_loss, s.avg_fwd_ret_20d, m.med_fwd_ret_20d
FROM (SELECT signal_label, COUNT(*) AS n_obs,
             AVG(CASE WHEN fwd_ret_20d > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
             AVG(CASE WHEN fwd_ret_20d > 0 THEN fwd_ret_20d END) AS avg_win,
             ABS(AVG(CASE WHEN fwd_ret_20d <= 0 THEN fwd_ret_20d END)) AS avg_loss,
             AVG(fwd_ret_20d) AS avg_fwd_ret_20d
      FROM scores WHERE fwd_ret_20d IS NOT NULL GROUP BY signal_label) s
LEFT JOIN (SELECT signal_label,
                  (MAX(CASE WHEN rn = (n + 1) // 2 THEN fwd_ret_20d END)
                   + MAX(CASE WHEN rn = n // 2 + 1 THEN fwd_ret_20d END)) / 2.0 AS med_fwd_ret_20d
           FROM (SELECT signal_label, fwd_ret_20d,
                        row_number() OVER (PARTITION BY signal_label ORDER BY fwd_ret_20d) AS rn,
                        COUNT(*) OVER (PARTITION BY signal_label) AS n
                 FROM scores WHERE fwd_ret_20d IS NOT NULL)
           GROUP BY signal_label) m ON m.signal_label = s.signal_label
