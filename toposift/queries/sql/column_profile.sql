WITH counts AS (
    SELECT column_name, value, NOT list_contains(missing, value) AS filled, count(*) AS n
    FROM admin_names
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, ufi, uni)))),
         markers
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS marker_rows,
       coalesce(sum(n) FILTER (filled), 0)::BIGINT AS filled_rows,
       count(*) FILTER (filled) AS distinct_values,
       (max(length(value)) FILTER (filled))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (filled) AS top_value,
       coalesce(max(n) FILTER (filled), 0) AS top_rows
FROM (SELECT unnest(expected) AS column_name FROM dump_columns) LEFT JOIN counts USING (column_name)
WHERE column_name NOT IN ('ufi', 'uni') GROUP BY column_name
