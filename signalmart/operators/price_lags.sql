-- needs: upsert_restated_prices
SELECT ticker, trade_date, close_price,
       lag(close_price, 1) OVER w AS close_lag1,
       lag(close_price, 5) OVER w AS close_lag5,
       lag(close_price, 20) OVER w AS close_lag20
FROM upsert_restated_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
