-- needs: price_returns
SELECT ticker, trade_date, close_price, volume_shares, value_idr,
       lag(close_price, 1) OVER w AS close_lag1,
       lag(close_price, 5) OVER w AS close_lag5,
       lag(close_price, 20) OVER w AS close_lag20,
       CAST(SUM(value_idr) OVER w20 AS DOUBLE) / NULLIF(COUNT(value_idr) OVER w20, 0) AS avg_value_20d,
       STDDEV_SAMP(ret_1d) OVER w20 AS vol_20d,
       lead(close_price, 5) OVER w AS close_fwd5,
       lead(close_price, 20) OVER w AS close_fwd20
FROM price_returns
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
       w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
