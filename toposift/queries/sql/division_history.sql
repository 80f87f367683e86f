WITH edits AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY uni ORDER BY changed_at, change_id) AS ended_at
    FROM valid_changes
),
spans AS (
    SELECT 'dump' AS source, line_no, NULL AS since, min(changed_at) AS until
    FROM admin_names LEFT JOIN edits USING (uni) GROUP BY line_no
    UNION ALL
    SELECT 'edits', change_id, changed_at, ended_at FROM edits WHERE op <> 'delete'
),
standing AS (SELECT * FROM all_candidates JOIN spans USING (source, line_no) WHERE profile = 'lenient'),
instants AS (SELECT DISTINCT ufi, unnest([NULL, since, until]) AS instant FROM standing),
states AS (
    SELECT i.ufi, instant,
           any_value(COLUMNS('^(uni|full_name|desig_cd|cc_ft|adm1|latitude|longitude)$')
                     ORDER BY type_priority, rank_priority, language_priority, source, line_no)
    FROM instants i LEFT JOIN standing s
        ON i.ufi = s.ufi AND coalesce(since, '-infinity') <= coalesce(instant, '-infinity')
       AND coalesce(instant, '-infinity') < coalesce(until, 'infinity')
    GROUP BY i.ufi, instant
),
turns AS (
    SELECT *, (uni, full_name, desig_cd, cc_ft, adm1, latitude, longitude) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ufi ORDER BY instant NULLS FIRST)
),
ended AS (
    SELECT *, lead(instant) OVER (PARTITION BY ufi ORDER BY instant NULLS FIRST) AS valid_to
    FROM turns
)
SELECT ufi, row_number() OVER (PARTITION BY ufi ORDER BY instant NULLS FIRST)::INT AS version_no,
       instant AS valid_from, valid_to, uni, full_name, desig_cd, cc_ft, adm1, latitude, longitude
FROM ended WHERE desig_cd IS NOT NULL
