SELECT file_path, CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes, COUNT(*) AS line_count
FROM landed_files
WHERE file_path ILIKE '%.csv'
GROUP BY file_path
