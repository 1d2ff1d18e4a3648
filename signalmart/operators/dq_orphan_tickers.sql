-- needs: load_market_data, load_issuer_master
SELECT DISTINCT p.ticker
FROM load_market_data p
WHERE NOT EXISTS (SELECT 1 FROM load_issuer_master i WHERE i.ticker = p.ticker)
