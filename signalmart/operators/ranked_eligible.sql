-- needs: eligible_universe
SELECT *,
       100.0 * (CAST(0.40 AS DOUBLE) * r_accum + CAST(0.25 AS DOUBLE) * r_anti_dist
                + CAST(0.20 AS DOUBLE) * r_persist + CAST(0.15 AS DOUBLE) * r_quiet) AS raw_score
FROM (SELECT *,
             PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY accum_score_20d ASC NULLS LAST) AS r_accum,
             PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY -dist_score_20d ASC NULLS LAST) AS r_anti_dist,
             PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY persist_days_20d ASC NULLS LAST) AS r_persist,
             PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY -ret_20d ASC NULLS LAST) AS r_quiet
      FROM eligible_universe)
