-- needs: broker_intensity
SELECT ticker, trade_date, close_price, accum_intensity, hhi_20d, top_buyer_code, top_buyer_persistence,
       ret_20d, fwd_ret_20d, vol_20d,
       sign(raw_score) * floor(abs(raw_score) * 100 + (0.5 + 1e-9)) / 100 + 0.0 AS score,
       CASE WHEN raw_score >= 85 THEN 'STEALTH_ACCUMULATION'
            WHEN raw_score >= 70 THEN 'ACCUMULATION'
            WHEN raw_score <= 15 THEN 'DISTRIBUTION'
            ELSE 'NEUTRAL' END AS signal_label
FROM (SELECT *,
             100.0 * (CAST(0.40 AS DOUBLE) * r_accum + CAST(0.25 AS DOUBLE) * r_conc
                      + CAST(0.20 AS DOUBLE) * r_persist + CAST(0.15 AS DOUBLE) * r_quiet) AS raw_score
      FROM (SELECT *,
                   PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY accum_intensity ASC NULLS LAST) AS r_accum,
                   PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY hhi_20d ASC NULLS LAST) AS r_conc,
                   PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY top_buyer_persistence ASC NULLS LAST) AS r_persist,
                   PERCENT_RANK() OVER (PARTITION BY trade_date ORDER BY -ret_20d ASC NULLS LAST) AS r_quiet
            FROM broker_intensity WHERE ret_20d IS NOT NULL))
