-- needs: ranked_eligible
SELECT ticker, trade_date, r_accum, r_anti_dist, r_persist, r_quiet FROM ranked_eligible
