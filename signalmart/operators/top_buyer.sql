-- needs: broker_net_flow, broker_daily_totals
SELECT t.ticker, t.trade_date, b.broker_code AS top_buyer_code, b.net_value AS top_buyer_net,
       CAST(b.net_value AS DOUBLE) / NULLIF(CAST(t.total_net_buy AS DOUBLE), 0) AS top_buyer_share
FROM broker_daily_totals t
LEFT JOIN (SELECT ticker, trade_date, broker_code, net_value FROM broker_net_flow
           WHERE net_value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY net_value DESC, broker_code ASC) = 1) b
  ON b.ticker = t.ticker AND b.trade_date = t.trade_date
