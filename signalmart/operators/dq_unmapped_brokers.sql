SELECT s.broker_code, COUNT(*) AS n_rows
FROM broker_summary s
WHERE NOT EXISTS (SELECT 1 FROM brokers b WHERE b.broker_code = s.broker_code)
GROUP BY s.broker_code
