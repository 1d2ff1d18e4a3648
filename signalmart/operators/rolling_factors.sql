-- needs: rolled_factors
SELECT ticker, trade_date, accum_score_20d, dist_score_20d, volume_score_20d FROM rolled_factors
