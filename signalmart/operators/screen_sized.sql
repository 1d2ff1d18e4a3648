-- needs: position_sizing
SELECT ticker, signal_label, score, win_rate, payoff_ratio, kelly_full, suggested_weight,
       sizing_caveat, edge_sample_size
FROM position_sizing
WHERE sizing_caveat = 'OK' AND suggested_weight > 0
ORDER BY suggested_weight DESC, ticker
LIMIT 20
