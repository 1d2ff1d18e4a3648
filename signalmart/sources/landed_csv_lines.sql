SELECT file_path, line_no, line,
       regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well_formed,
       list_transform(
           regexp_extract_all(t || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
       ) AS raw_fields
FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM landed_files
      WHERE suffix(file_path, 'market_data.csv') AND line_no > 1)
