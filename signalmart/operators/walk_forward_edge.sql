-- needs: scores, upsert_restated_prices
SELECT d.as_of_date, o.signal_label, COUNT(*) AS n_obs,
       AVG(CASE WHEN o.r > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
       AVG(CASE WHEN o.r > 0 THEN o.r END) AS avg_win,
       ABS(AVG(CASE WHEN o.r <= 0 THEN o.r END)) AS avg_loss
FROM (SELECT DISTINCT trade_date AS as_of_date FROM scores) d
JOIN (SELECT s.signal_label, s.fwd_ret_20d AS r, e.end_date
      FROM scores s
      JOIN (SELECT ticker, trade_date,
                   lead(trade_date, 20) OVER (PARTITION BY ticker ORDER BY trade_date) AS end_date
            FROM upsert_restated_prices) e
        ON e.ticker = s.ticker AND e.trade_date = s.trade_date
      WHERE s.fwd_ret_20d IS NOT NULL AND e.end_date IS NOT NULL) o
  ON o.end_date < d.as_of_date
GROUP BY d.as_of_date, o.signal_label
