-- needs: landed_tsv_checked
SELECT file_path, line_no, line, reason FROM landed_tsv_checked WHERE reason IS NOT NULL
