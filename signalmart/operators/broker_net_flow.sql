SELECT s.ticker, s.trade_date, s.broker_code, COALESCE(b.is_foreign, FALSE) AS is_foreign,
       s.buy_value - s.sell_value AS net_value, s.buy_value + s.sell_value AS gross_value
FROM broker_summary s
LEFT JOIN brokers b ON b.broker_code = s.broker_code
