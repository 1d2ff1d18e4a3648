-- needs: broker_rolled
SELECT ticker, trade_date, close_price, avg_value_20d, vol_20d, top_buyer_code, top_buyer_persistence,
       foreign_net_20d, hhi_20d, total_value_20d
FROM broker_rolled
