-- needs: position_sizing
SELECT signal_label, sizing_caveat, AVG(suggested_weight) AS avg_suggested_weight,
       AVG(kelly_full) AS avg_kelly_full, AVG(win_rate) AS avg_win_rate,
       AVG(payoff_ratio) AS avg_payoff_ratio, MAX(edge_sample_size) AS max_edge_sample_size
FROM position_sizing
GROUP BY signal_label, sizing_caveat
