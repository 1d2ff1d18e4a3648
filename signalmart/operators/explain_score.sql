-- needs: scored_rows
SELECT ticker, trade_date,
       40.0 * r_accum AS contrib_accum, 25.0 * r_anti_dist AS contrib_anti_dist,
       20.0 * r_persist AS contrib_persist, 15.0 * r_quiet AS contrib_quiet, score
FROM scored_rows
