-- needs: broker_days
SELECT f.broker_code, f.is_foreign,
       COUNT(*) FILTER (f.net > 0) AS n_buys, AVG(f.r) FILTER (f.net > 0) AS buy_return, AVG(p.r) FILTER (f.net > 0) AS buy_peer_return,
       COUNT(*) FILTER (f.net < 0) AS n_sells, AVG(f.r) FILTER (f.net < 0) AS sell_return, AVG(p.r) FILTER (f.net < 0) AS sell_peer_return
FROM broker_days f
JOIN (SELECT trade_date, AVG(r) AS r FROM (SELECT DISTINCT ticker, trade_date, r FROM broker_days) GROUP BY trade_date) p
  ON p.trade_date = f.trade_date
GROUP BY f.broker_code, f.is_foreign
