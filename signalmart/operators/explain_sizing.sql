-- needs: kelly_rows, position_sizing
SELECT k.ticker, k.signal_label, p.score, k.n_obs, k.win_rate, k.avg_win, k.avg_loss, k.payoff_b,
       k.kelly_full AS kelly_raw, p.suggested_weight, p.sizing_caveat
FROM kelly_rows k JOIN position_sizing p ON p.ticker = k.ticker
WHERE k.ticker IN (SELECT ticker FROM listed_stocks WHERE ticker IS NOT NULL)
