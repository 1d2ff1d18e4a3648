-- needs: rolled_factors
SELECT ticker, trade_date, close_price, avg_value_20d, vol_20d,
       accum_score_20d, dist_score_20d, volume_score_20d, persist_days_20d,
       CAST(close_price AS DOUBLE) / NULLIF(CAST(close_lag20 AS DOUBLE), 0) - 1 AS ret_20d,
       CAST(close_price AS DOUBLE) / NULLIF(CAST(close_lag5 AS DOUBLE), 0) - 1 AS ret_5d,
       CAST(close_fwd5 AS DOUBLE) / NULLIF(CAST(close_price AS DOUBLE), 0) - 1 AS fwd_ret_5d,
       CAST(close_fwd20 AS DOUBLE) / NULLIF(CAST(close_price AS DOUBLE), 0) - 1 AS fwd_ret_20d
FROM rolled_factors
