-- needs: broker_net_flow, broker_daily_totals
SELECT t.ticker, t.trade_date, COALESCE(h.buy_hhi, 0.0) AS buy_hhi
FROM broker_daily_totals t
LEFT JOIN (SELECT n.ticker, n.trade_date,
                  SUM(POWER(CAST(n.net_value AS DOUBLE) / NULLIF(CAST(t2.total_net_buy AS DOUBLE), 0), 2)) AS buy_hhi
           FROM broker_net_flow n
           JOIN broker_daily_totals t2 ON t2.ticker = n.ticker AND t2.trade_date = n.trade_date
           WHERE n.net_value > 0
           GROUP BY n.ticker, n.trade_date) h
  ON h.ticker = t.ticker AND h.trade_date = t.trade_date
