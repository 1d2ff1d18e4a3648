-- needs: landed_csv_lines
SELECT file_path, line_no, line, ok_shape,
       f[1] AS ticker, f[2] AS d, f[3] AS o, f[4] AS h, f[5] AS l, f[6] AS c, f[7] AS v, f[8] AS x,
       CASE
         WHEN NOT ok_shape THEN 'field_count'
         WHEN f[1] IS NULL OR f[2] IS NULL THEN 'null_key'
         WHEN length(f[1]) > 10 THEN 'too_long'
         WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f[2] AS DATE) IS NULL
           OR (f[3] IS NOT NULL AND NOT regexp_full_match(f[3], '-?[0-9]{1,14}(\.[0-9]{1,4})?'))
           OR (f[4] IS NOT NULL AND NOT regexp_full_match(f[4], '-?[0-9]{1,14}(\.[0-9]{1,4})?'))
           OR (f[5] IS NOT NULL AND NOT regexp_full_match(f[5], '-?[0-9]{1,14}(\.[0-9]{1,4})?'))
           OR (f[6] IS NOT NULL AND NOT regexp_full_match(f[6], '-?[0-9]{1,14}(\.[0-9]{1,4})?'))
           OR (f[7] IS NOT NULL AND NOT regexp_full_match(f[7], '-?[0-9]{1,38}'))
           OR (f[8] IS NOT NULL AND NOT regexp_full_match(f[8], '-?[0-9]{1,38}')) THEN 'bad_value'
       END AS reason
FROM (SELECT file_path, line_no, line, ok_shape,
             CASE WHEN ok_shape THEN list_transform(raw_fields, lambda v: CASE WHEN v IN ('', 'NULL', 'null', 'NaN') THEN NULL ELSE v END) END AS f
      FROM (SELECT *, well_formed AND len(raw_fields) = 8 AS ok_shape FROM landed_csv_lines))
