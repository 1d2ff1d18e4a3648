-- needs: landed_csv_checked
SELECT file_path, line_no, ticker, CAST(d AS DATE) AS trade_date,
       CAST(o AS DECIMAL(18,4)) AS open_price, CAST(h AS DECIMAL(18,4)) AS high_price,
       CAST(l AS DECIMAL(18,4)) AS low_price, CAST(c AS DECIMAL(18,4)) AS close_price,
       CAST(v AS DECIMAL(38,0)) AS volume_shares, CAST(x AS DECIMAL(38,0)) AS value_idr
FROM landed_csv_checked
WHERE reason IS NULL
