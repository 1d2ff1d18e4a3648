SELECT DISTINCT ticker, trade_date, open_price, high_price, low_price, close_price, id, fetched_at
FROM market_data
WHERE trade_date >= DATE '2024-02-01' AND ticker IS NOT NULL
  AND (high_price < low_price OR close_price > high_price OR close_price < low_price)
