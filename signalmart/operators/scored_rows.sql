-- needs: ranked_eligible
SELECT *,
       sign(raw_score) * floor(abs(raw_score) * 100 + (0.5 + 1e-9)) / 100 + 0.0 AS score,
       CASE WHEN raw_score >= 85 THEN 'STEALTH_ACCUMULATION'
            WHEN raw_score >= 70 THEN 'ACCUMULATION'
            WHEN raw_score <= 15 THEN 'DISTRIBUTION'
            ELSE 'NEUTRAL' END AS signal_label
FROM ranked_eligible
