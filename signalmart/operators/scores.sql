-- needs: scored_rows
SELECT ticker, trade_date, close_price, accum_score_20d, dist_score_20d, persist_days_20d,
       ret_20d, fwd_ret_5d, fwd_ret_20d, avg_value_20d, vol_20d, score, signal_label
FROM scored_rows
