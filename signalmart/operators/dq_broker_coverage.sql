-- needs: load_market_data
SELECT COUNT(*) FILTER (WHERE p) AS price_ticker_days,
       COUNT(*) FILTER (WHERE b) AS broker_ticker_days,
       COUNT(*) FILTER (WHERE p AND NOT b) AS priced_without_flows,
       COUNT(*) FILTER (WHERE b AND NOT p) AS flows_without_price
FROM (SELECT COALESCE(x.ticker, y.ticker) AS ticker, COALESCE(x.trade_date, y.trade_date) AS trade_date,
             x.ticker IS NOT NULL AS p, y.ticker IS NOT NULL AS b
      FROM (SELECT DISTINCT ticker, trade_date FROM load_market_data WHERE ticker IS NOT NULL AND trade_date IS NOT NULL) x
      FULL JOIN (SELECT DISTINCT ticker, trade_date FROM broker_summary WHERE ticker IS NOT NULL AND trade_date IS NOT NULL) y
        ON x.ticker = y.ticker AND x.trade_date = y.trade_date)
