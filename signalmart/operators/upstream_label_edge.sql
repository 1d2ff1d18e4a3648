-- needs: scores, load_stock_scores
SELECT s.signal_label, u.upstream_signal, COUNT(*) AS n_days, COUNT(s.fwd_ret_20d) AS n_obs,
       AVG(CASE WHEN s.fwd_ret_20d > 0 THEN 1.0 WHEN s.fwd_ret_20d <= 0 THEN 0.0 END) AS win_rate,
       AVG(s.fwd_ret_20d) AS avg_fwd_ret_20d
FROM scores s
LEFT JOIN (SELECT DISTINCT ticker, trade_date, upper(trim(source_signal)) AS upstream_signal
           FROM load_stock_scores WHERE trim(source_signal) <> '') u
  ON u.ticker = s.ticker AND u.trade_date = s.trade_date
GROUP BY s.signal_label, u.upstream_signal
