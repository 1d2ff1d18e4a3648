-- needs: price_returns
SELECT ticker, trade_date, close_price, ret_1d FROM price_returns
