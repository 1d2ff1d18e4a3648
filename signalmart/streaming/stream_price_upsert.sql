-- needs: upsert_restated_prices
SELECT * FROM upsert_restated_prices
