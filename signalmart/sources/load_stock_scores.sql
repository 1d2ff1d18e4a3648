SELECT ticker, trade_date, final_score, signal, source_score, source_signal, source_smart_money_label
FROM stock_scores
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
  AND trade_date >= DATE '2024-02-01' AND length(ticker) <= 10
  AND (signal IS NULL OR length(signal) <= 20)
  AND (source_signal IS NULL OR length(source_signal) <= 50)
  AND (source_smart_money_label IS NULL OR length(source_smart_money_label) <= 20)
