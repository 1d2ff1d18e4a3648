-- needs: accumulation_signals
SELECT * FROM accumulation_signals
WHERE avg_value_20d >= 1e9 AND accum_score_20d IS NOT NULL
