-- needs: position_sizing
SELECT signal_label, sizing_caveat, COUNT(*) AS n_tickers, AVG(win_rate) AS avg_win_rate,
       AVG(kelly_full) AS avg_kelly_full
FROM position_sizing GROUP BY signal_label, sizing_caveat
