-- needs: scores
SELECT signal_label, date_trunc('quarter', trade_date) AS quarter, fwd_ret_20d AS r,
       fwd_ret_20d - AVG(fwd_ret_20d) OVER (PARTITION BY trade_date) AS x
FROM scores WHERE fwd_ret_20d IS NOT NULL
