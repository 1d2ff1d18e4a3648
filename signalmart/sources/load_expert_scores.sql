SELECT ticker, trade_date, accumulation_score, distribution_score, volume_score,
       liquidity_score, volatility_score
FROM expert_scores
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  AND trade_date >= DATE '2024-02-01' AND length(ticker) <= 10
