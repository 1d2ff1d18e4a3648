SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume_shares,
       CAST(ROUND(CAST(COALESCE(close_price, 0) AS DECIMAL(18,4))
                  * CAST(COALESCE(volume_shares, 0) AS DECIMAL(20,0)), 0) AS DECIMAL(38,0)) AS value_idr
FROM market_data
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  AND trade_date >= DATE '2024-02-01' AND length(ticker) <= 10
