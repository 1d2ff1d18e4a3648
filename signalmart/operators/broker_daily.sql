-- needs: broker_daily_totals, buyer_concentration, top_buyer
SELECT t.ticker, t.trade_date, t.total_value, t.total_net_buy, t.foreign_net_value, c.buy_hhi,
       b.top_buyer_code, b.top_buyer_share
FROM broker_daily_totals t
JOIN buyer_concentration c ON c.ticker = t.ticker AND c.trade_date = t.trade_date
JOIN top_buyer b ON b.ticker = t.ticker AND b.trade_date = t.trade_date
