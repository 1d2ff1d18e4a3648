-- needs: scores
SELECT ticker, trade_date, signal_label, score, previous_date, previous_label
FROM (SELECT ticker, trade_date, signal_label, score,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_date,
             lag(signal_label) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_label
      FROM scores
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1)
WHERE signal_label IN ('STEALTH_ACCUMULATION', 'ACCUMULATION')
  AND (previous_label IS NULL OR previous_label NOT IN ('STEALTH_ACCUMULATION', 'ACCUMULATION'))
ORDER BY score DESC, ticker
