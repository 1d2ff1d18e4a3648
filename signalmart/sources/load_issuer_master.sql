SELECT l.ticker, l.name AS company_name, l.sector, l.industry AS sub_sector,
       o.listed_shares, o.free_float_pct,
       CASE WHEN o.ticker IS NULL THEN FALSE ELSE o.is_lq45 END AS is_lq45,
       TRUE AS is_active
FROM listed_stocks l
LEFT JOIN issuer_overrides o ON o.ticker = l.ticker
WHERE l.is_active = 1 AND l.ticker IS NOT NULL
  AND (l.name IS NULL OR length(l.name) <= 300)
  AND (l.sector IS NULL OR length(l.sector) <= 100)
  AND (l.industry IS NULL OR length(l.industry) <= 100)
