-- needs: attached_factors
SELECT ticker, trade_date,
       CAST(accumulation_score AS DOUBLE) AS accumulation_score,
       CAST(distribution_score AS DOUBLE) AS distribution_score,
       CAST(volume_score AS DOUBLE) AS volume_score,
       net_accum_day
FROM attached_factors
