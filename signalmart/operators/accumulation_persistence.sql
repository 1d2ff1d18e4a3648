-- needs: rolled_factors
SELECT ticker, trade_date, persist_days_20d FROM rolled_factors
