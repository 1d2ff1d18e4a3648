-- needs: load_market_data, load_expert_scores, load_stock_scores
SELECT 'market_data' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT ticker) AS ticker_count,
       MIN(trade_date) AS first_date, MAX(trade_date) AS last_date FROM load_market_data
UNION ALL
SELECT 'expert_scores', COUNT(*), COUNT(DISTINCT ticker), MIN(trade_date), MAX(trade_date) FROM load_expert_scores
UNION ALL
SELECT 'stock_scores', COUNT(*), COUNT(DISTINCT ticker), MIN(trade_date), MAX(trade_date) FROM load_stock_scores
