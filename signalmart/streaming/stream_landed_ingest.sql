-- needs: parse_landed_csv
SELECT * FROM parse_landed_csv
