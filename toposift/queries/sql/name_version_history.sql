WITH events AS (
    SELECT * FROM valid_changes
    UNION ALL BY NAME
    SELECT 'dump' AS op, * FROM admin_names WHERE uni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uni ORDER BY line_no) = 1
)
SELECT uni, row_number() OVER (PARTITION BY uni ORDER BY event_no)::INT AS version_no, change_id,
       changed_at AS valid_from, valid_to, ufi, full_name, nt, name_rank
FROM (SELECT *, row_number() OVER history AS event_no, lead(changed_at) OVER history AS valid_to
      FROM events WINDOW history AS (PARTITION BY uni ORDER BY changed_at NULLS FIRST, change_id))
WHERE op <> 'delete'
