SELECT * FROM (
  SELECT ticker, trade_date, buy_value, sell_value,
         ABS(CAST(buy_value - sell_value AS DOUBLE) / NULLIF(CAST(buy_value AS DOUBLE), 0)) AS imbalance
  FROM (SELECT ticker, trade_date, CAST(SUM(buy_value) AS BIGINT) AS buy_value,
               CAST(SUM(sell_value) AS BIGINT) AS sell_value
        FROM broker_summary GROUP BY ticker, trade_date))
WHERE imbalance > 0.02
