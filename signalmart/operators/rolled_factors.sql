-- needs: attached_factors
SELECT *,
       CAST(SUM(accumulation_score) OVER w AS DOUBLE) / NULLIF(COUNT(accumulation_score) OVER w, 0) AS accum_score_20d,
       CAST(SUM(distribution_score) OVER w AS DOUBLE) / NULLIF(COUNT(distribution_score) OVER w, 0) AS dist_score_20d,
       CAST(SUM(volume_score) OVER w AS DOUBLE) / NULLIF(COUNT(volume_score) OVER w, 0) AS volume_score_20d,
       CAST(SUM(net_accum_day) OVER w AS BIGINT) AS persist_days_20d
FROM attached_factors
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
