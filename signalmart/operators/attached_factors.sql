-- needs: price_features, factor_rows
SELECT p.*, f.accumulation_score, f.distribution_score, f.volume_score,
       CASE WHEN f.accumulation_score > f.distribution_score THEN 1 ELSE 0 END AS net_accum_day
FROM price_features p
LEFT JOIN factor_rows f ON f.ticker = p.ticker AND f.trade_date = p.trade_date
