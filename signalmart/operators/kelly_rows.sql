-- needs: latest_per_ticker, signal_edge
SELECT latest.*, bet.* EXCLUDE (signal_label)
FROM latest_per_ticker AS latest,
     (SELECT signal_label, n_obs, win_rate, avg_win, avg_loss,
             CASE WHEN avg_loss <> 0 THEN avg_win / avg_loss END AS payoff_b,
             CASE WHEN payoff_b <> 0 THEN (payoff_b * win_rate - (1.0 - win_rate)) / payoff_b END AS kelly_full
      FROM signal_edge) AS bet
WHERE latest.signal_label = bet.signal_label
