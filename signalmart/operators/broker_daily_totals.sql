-- needs: broker_net_flow
SELECT ticker, trade_date,
       CAST(SUM(gross_value) AS DOUBLE) / 2.0 AS total_value,
       CAST(COALESCE(SUM(CASE WHEN net_value > 0 THEN net_value END), 0) AS BIGINT) AS total_net_buy,
       CAST(COALESCE(SUM(CASE WHEN is_foreign THEN net_value END), 0) AS BIGINT) AS foreign_net_value
FROM broker_net_flow
GROUP BY ticker, trade_date
