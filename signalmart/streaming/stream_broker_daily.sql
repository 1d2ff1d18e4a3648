-- needs: broker_daily
SELECT * FROM broker_daily
