SELECT file_name, len(header)::INT AS column_count,
       coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN header IF NOT list_contains(expected, name)])), ','), '')
           AS extra_columns,
       len(absent) = 0 AS strict_ok, lenient_ok,
       (SELECT count(*) FROM dump_lines l
        WHERE l.file_name = h.file_name AND line_id <> header_id AND line_text <> '') AS data_lines
FROM headers h
