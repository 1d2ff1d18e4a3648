-- needs: upsert_restated_prices
SELECT ticker, trade_date, close_price,
       lead(close_price, 5) OVER w AS close_fwd5,
       lead(close_price, 20) OVER w AS close_fwd20
FROM upsert_restated_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
