-- needs: broker_net_flow, horizon_returns
SELECT n.*, h.fwd_ret_20d AS r
FROM (SELECT ticker, trade_date, broker_code, is_foreign, SUM(net_value) AS net
      FROM broker_net_flow GROUP BY ticker, trade_date, broker_code, is_foreign) n
JOIN horizon_returns h ON h.ticker = n.ticker AND h.trade_date = n.trade_date
WHERE n.net IS NOT NULL AND h.fwd_ret_20d IS NOT NULL
