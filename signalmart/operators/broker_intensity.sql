-- needs: broker_rolled
SELECT *,
       CAST(foreign_net_20d AS DOUBLE) / NULLIF(total_value_20d, 0) AS accum_intensity,
       close_price / NULLIF(CAST(close_lag20 AS DOUBLE), 0) - 1 AS ret_20d,
       CAST(close_fwd20 AS DOUBLE) / NULLIF(close_price, 0) - 1 AS fwd_ret_20d
FROM broker_rolled
