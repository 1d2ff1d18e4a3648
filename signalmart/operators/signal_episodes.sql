-- needs: scores
SELECT ticker, MIN(trade_date) AS start_date, MAX(trade_date) AS end_date, ANY_VALUE(signal_label) AS signal_label,
       ANY_VALUE(previous_label) AS previous_label, COUNT(*) AS n_rows, MAX(trade_date) = ANY_VALUE(last_date) AS is_current,
       MAX(score) AS max_score,
       CAST(SUM(close_price) FILTER (is_end) AS DOUBLE)
         / NULLIF(CAST(SUM(close_price) FILTER (is_start) AS DOUBLE), 0) - 1 AS ret_during,
       SUM(fwd_ret_20d) FILTER (is_end) AS fwd_ret_20d
FROM (SELECT s.*, b.start_date, b.previous_label,
             s.trade_date = b.start_date AS is_start,
             s.trade_date = MAX(s.trade_date) OVER (PARTITION BY s.ticker, b.start_date) AS is_end,
             MAX(s.trade_date) OVER (PARTITION BY s.ticker) AS last_date
      FROM scores s
      ASOF JOIN (SELECT ticker, trade_date AS start_date, previous_label
                 FROM (SELECT ticker, trade_date, signal_label,
                              lag(signal_label) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_label
                       FROM scores)
                 WHERE previous_label IS DISTINCT FROM signal_label) b
        ON b.ticker = s.ticker AND s.trade_date >= b.start_date)
GROUP BY ticker, start_date
