-- needs: load_expert_scores
SELECT ticker, trade_date,
       CAST((2 * CAST(SUM(CAST(accumulation_score * 100 AS BIGINT)) AS HUGEINT) * 10000000000000 + COUNT(accumulation_score)) // NULLIF(2 * COUNT(accumulation_score), 0) AS DECIMAL(19,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS accumulation_score,
       CAST((2 * CAST(SUM(CAST(distribution_score * 100 AS BIGINT)) AS HUGEINT) * 10000000000000 + COUNT(distribution_score)) // NULLIF(2 * COUNT(distribution_score), 0) AS DECIMAL(19,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS distribution_score,
       CAST((2 * CAST(SUM(CAST(volume_score * 100 AS BIGINT)) AS HUGEINT) * 10000000000000 + COUNT(volume_score)) // NULLIF(2 * COUNT(volume_score), 0) AS DECIMAL(19,0)) * CAST(0.000000000000001 AS DECIMAL(16,15)) AS volume_score
FROM load_expert_scores
GROUP BY ticker, trade_date
