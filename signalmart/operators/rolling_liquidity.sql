-- needs: upsert_restated_prices
SELECT ticker, trade_date, value_idr,
       CAST(SUM(value_idr) OVER w AS DOUBLE) / NULLIF(COUNT(value_idr) OVER w, 0) AS avg_value_20d
FROM upsert_restated_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
