-- needs: scored_rows
SELECT ticker, trade_date, score, signal_label FROM scored_rows
