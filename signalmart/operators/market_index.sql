-- needs: upsert_restated_prices
SELECT 'EQUAL_WEIGHTED' AS index_code, trade_date,
       1000 * exp(SUM(ln(1 + market_return)) OVER (ORDER BY trade_date)) AS close_level, volume_shares, value_idr
FROM (SELECT trade_date, COALESCE(AVG(ret), 0) AS market_return,
             SUM(volume_shares) AS volume_shares, SUM(value_idr) AS value_idr
      FROM (SELECT trade_date, volume_shares, value_idr,
                   CAST(close_price AS DOUBLE)
                     / CAST(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE) - 1 AS ret
            FROM upsert_restated_prices WHERE close_price > 0)
      GROUP BY trade_date)
