-- needs: kelly_rows
SELECT ticker, signal_label, n_obs, win_rate, avg_win, avg_loss, payoff_b, kelly_full FROM kelly_rows
