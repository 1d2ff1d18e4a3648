-- needs: broker_daily, top_buyer_persistence, price_features
SELECT d.ticker, d.trade_date, CAST(f.close_price AS DOUBLE) AS close_price, f.close_lag20, f.close_fwd20,
       f.avg_value_20d, f.vol_20d, d.top_buyer_code, p.top_buyer_persistence,
       CAST(SUM(d.foreign_net_value) OVER w AS BIGINT) AS foreign_net_20d,
       SUM(d.buy_hhi) OVER w / NULLIF(CAST(COUNT(d.buy_hhi) OVER w AS DOUBLE), 0) AS hhi_20d,
       SUM(d.total_value) OVER w AS total_value_20d
FROM broker_daily d
JOIN top_buyer_persistence p ON p.ticker = d.ticker AND p.trade_date = d.trade_date
JOIN price_features f ON f.ticker = d.ticker AND f.trade_date = d.trade_date
WINDOW w AS (PARTITION BY d.ticker ORDER BY d.trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
