-- needs: signal_edge
SELECT signal_label, n_obs, win_rate, payoff, avg_fwd_ret_20d, kelly,
       CASE WHEN n_obs < 50 THEN 'INSUFFICIENT_SAMPLE'
            WHEN kelly IS NULL OR kelly <= 0 THEN 'NO_EDGE'
            ELSE 'EDGE' END AS verdict
FROM (SELECT *, (payoff * win_rate - (1.0 - win_rate)) / NULLIF(payoff, 0) AS kelly
      FROM (SELECT signal_label, n_obs, win_rate, avg_win / NULLIF(avg_loss, 0) AS payoff, avg_fwd_ret_20d
            FROM signal_edge))
