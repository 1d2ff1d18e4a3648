-- needs: load_market_data, load_expert_scores
SELECT COUNT(DISTINCT (p.ticker, p.trade_date)) AS price_ticker_days,
       COUNT(DISTINCT CASE WHEN f.ticker IS NOT NULL THEN (p.ticker, p.trade_date) END) AS factor_ticker_days
FROM (SELECT DISTINCT ticker, trade_date FROM load_market_data
      WHERE ticker IS NOT NULL AND trade_date IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT ticker, trade_date FROM load_expert_scores) f
  ON f.ticker = p.ticker AND f.trade_date = p.trade_date
