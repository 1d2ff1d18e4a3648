-- needs: sensitivity_labels
SELECT l.setting, l.signal_label, COUNT(*) AS n_rows,
       COUNT(*) FILTER (l.signal_label = d.signal_label) AS n_same, COUNT(l.r) AS n_obs,
       AVG(CASE WHEN l.r > 0 THEN 1.0 WHEN l.r <= 0 THEN 0.0 END) AS win_rate, AVG(l.r) AS avg_fwd_ret_20d
FROM sensitivity_labels l
LEFT JOIN (SELECT ticker, trade_date, signal_label FROM sensitivity_labels WHERE setting = 'default') d
  ON d.ticker = l.ticker AND d.trade_date = l.trade_date
GROUP BY l.setting, l.signal_label
