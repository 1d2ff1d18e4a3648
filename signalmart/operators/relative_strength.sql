-- needs: upsert_restated_prices, market_index
SELECT ticker, trade_date, ret_20d, market_ret_20d, (1 + ret_20d) / (1 + market_ret_20d) AS relative_strength
FROM (SELECT p.ticker, p.trade_date, CAST(p.close_price AS DOUBLE) / CAST(p.close_before AS DOUBLE) - 1 AS ret_20d,
             now.close_level / before.close_level - 1 AS market_ret_20d
      FROM (SELECT ticker, trade_date, close_price,
                   lag(close_price, 20) OVER (PARTITION BY ticker ORDER BY trade_date) AS close_before,
                   lag(trade_date, 20) OVER (PARTITION BY ticker ORDER BY trade_date) AS date_before
            FROM upsert_restated_prices WHERE close_price > 0) p
      JOIN market_index now ON now.trade_date = p.trade_date
      LEFT JOIN market_index before ON before.trade_date = p.date_before)
