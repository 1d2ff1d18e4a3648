-- needs: broker_intensity
SELECT ticker, trade_date, accum_intensity, ret_20d, fwd_ret_20d FROM broker_intensity
