-- needs: load_market_data, load_expert_scores, load_stock_scores, load_issuer_master
SELECT 'market_data' AS table_name, ticker, trade_date, COUNT(*) AS n_rows
FROM load_market_data GROUP BY ticker, trade_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'expert_scores', ticker, trade_date, COUNT(*) FROM load_expert_scores GROUP BY ticker, trade_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_scores', ticker, trade_date, COUNT(*) FROM load_stock_scores GROUP BY ticker, trade_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'issuers', ticker, CAST(NULL AS DATE), COUNT(*) FROM load_issuer_master GROUP BY ticker HAVING COUNT(*) > 1
