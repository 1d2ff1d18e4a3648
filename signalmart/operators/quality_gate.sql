-- needs: load_market_data, load_expert_scores, load_stock_scores, load_issuer_master, dq_orphan_tickers, dq_factor_coverage, dq_duplicate_keys, dq_unmapped_brokers, dq_flow_imbalance
SELECT 'orphan_tickers' AS check_name, (SELECT COUNT(*) FROM dq_orphan_tickers) AS findings
UNION ALL SELECT 'price_ticker_days', (SELECT price_ticker_days FROM dq_factor_coverage)
UNION ALL SELECT 'factor_ticker_days', (SELECT factor_ticker_days FROM dq_factor_coverage)
UNION ALL SELECT 'broken_ohlc', (SELECT COUNT(*) FROM load_market_data
                                 WHERE high_price < low_price OR close_price > high_price OR close_price < low_price)
UNION ALL SELECT 'duplicate_keys', (SELECT COUNT(*) FROM dq_duplicate_keys)
UNION ALL SELECT 'unmapped_brokers', (SELECT COUNT(*) FROM dq_unmapped_brokers)
UNION ALL SELECT 'imbalanced_flow_days', (SELECT COUNT(*) FROM dq_flow_imbalance)
