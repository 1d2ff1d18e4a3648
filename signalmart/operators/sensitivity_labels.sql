-- needs: accumulation_signals
SELECT setting, ticker, trade_date, r,
       CASE WHEN raw_score >= 85 THEN 'STEALTH_ACCUMULATION' WHEN raw_score >= 70 THEN 'ACCUMULATION'
            WHEN raw_score <= 15 THEN 'DISTRIBUTION' ELSE 'NEUTRAL' END AS signal_label
FROM (SELECT v.setting, s.ticker, s.trade_date, s.fwd_ret_20d AS r,
             ROUND(100 * (v.a * PERCENT_RANK() OVER (PARTITION BY v.setting, s.trade_date ORDER BY accum_score_20d ASC NULLS LAST)
                          + v.d * PERCENT_RANK() OVER (PARTITION BY v.setting, s.trade_date ORDER BY -dist_score_20d ASC NULLS LAST)
                          + v.p * PERCENT_RANK() OVER (PARTITION BY v.setting, s.trade_date ORDER BY persist_days_20d ASC NULLS LAST)
                          + v.q * PERCENT_RANK() OVER (PARTITION BY v.setting, s.trade_date ORDER BY -ret_20d ASC NULLS LAST))
                   / (v.a + v.d + v.p + v.q), 9) AS raw_score
      FROM accumulation_signals s
      JOIN (VALUES ('default', 1e9, 0.40::DOUBLE, 0.25::DOUBLE, 0.20::DOUBLE, 0.15::DOUBLE),
                   ('floor_0', 0, 0.40, 0.25, 0.20, 0.15), ('floor_5e9', 5e9, 0.40, 0.25, 0.20, 0.15),
                   ('no_accum', 1e9, 0, 0.25, 0.20, 0.15), ('no_anti_dist', 1e9, 0.40, 0, 0.20, 0.15),
                   ('no_persist', 1e9, 0.40, 0.25, 0, 0.15), ('no_quiet', 1e9, 0.40, 0.25, 0.20, 0)) v(setting, floor, a, d, p, q)
        ON s.avg_value_20d >= v.floor AND s.accum_score_20d IS NOT NULL)
