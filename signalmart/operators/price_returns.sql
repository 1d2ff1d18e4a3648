-- needs: upsert_restated_prices
SELECT *,
       CAST(close_price AS DOUBLE)
         / NULLIF(CAST(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE), 0) - 1 AS ret_1d
FROM upsert_restated_prices
