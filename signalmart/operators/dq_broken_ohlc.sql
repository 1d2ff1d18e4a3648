-- needs: load_market_data
SELECT ticker, trade_date, open_price, high_price, low_price, close_price
FROM load_market_data
WHERE high_price < low_price OR close_price > high_price OR close_price < low_price
ORDER BY ticker NULLS FIRST, trade_date NULLS FIRST, open_price NULLS FIRST,
         high_price NULLS FIRST, low_price NULLS FIRST, close_price NULLS FIRST
LIMIT 20
