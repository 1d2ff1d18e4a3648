-- needs: kelly_rows
SELECT ticker, trade_date, close_price, score, signal_label, persist_days_20d,
       sign(100.0 * ret_20d) * floor(abs(100.0 * ret_20d) * 100 + (0.5 + 1e-9)) / 100 + 0.0 AS ret_20d_pct,
       n_obs AS edge_sample_size,
       sign(win_rate) * floor(abs(win_rate) * 10000 + (0.5 + 1e-9)) / 10000 + 0.0 AS win_rate,
       sign(payoff_b) * floor(abs(payoff_b) * 10000 + (0.5 + 1e-9)) / 10000 + 0.0 AS payoff_ratio,
       COALESCE(floor(GREATEST(kelly_full, 0.0) * 10000 + (0.5 + 1e-9)) / 10000 + 0.0, 0.0) AS kelly_full,
       COALESCE(floor(LEAST(GREATEST(kelly_full, 0.0) * 0.25
                            * CASE WHEN n_obs < 100 THEN 0.5 ELSE 1.0 END
                            * CASE WHEN vol_20d > 0.05 THEN 0.5 ELSE 1.0 END, 0.10) * 10000 + (0.5 + 1e-9)) / 10000 + 0.0, 0.0)
         AS suggested_weight,
       CASE WHEN n_obs < 50 THEN 'INSUFFICIENT_SAMPLE'
            WHEN kelly_full <= 0 THEN 'NO_EDGE'
            WHEN vol_20d > 0.05 THEN 'HIGH_VOLATILITY'
            ELSE 'OK' END AS sizing_caveat
FROM kelly_rows
