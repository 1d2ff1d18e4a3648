-- needs: price_returns
SELECT ticker, trade_date, STDDEV_SAMP(ret_1d) OVER w AS vol_20d
FROM price_returns
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
