-- needs: broker_daily
SELECT ticker, trade_date, top_buyer_code,
       count(top_buyer_code) OVER (PARTITION BY ticker, top_buyer_code ORDER BY trade_date
                                   RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS top_buyer_persistence
FROM broker_daily
