-- needs: watchlist
SELECT signal_label, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       AVG(score) AS avg_score, AVG(persist_days_20d) AS avg_persist_days_20d,
       AVG(ret_20d_pct) AS avg_ret_20d_pct, AVG(avg_value_20d) AS avg_avg_value_20d
FROM watchlist
GROUP BY signal_label, CAST(date_trunc('month', trade_date) AS DATE)
