-- needs: landed_csv_checked
SELECT file_path, line_no, line, reason
FROM landed_csv_checked
WHERE reason IS NOT NULL
