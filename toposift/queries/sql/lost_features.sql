SELECT profile, ufi, CASE WHEN bool_or(shown) THEN 'coordinates' ELSE 'display' END AS lost_at,
       count(*) AS name_rows, any_value(full_name ORDER BY line_no) AS first_name
FROM judged WHERE administrative AND ufi IS NOT NULL
GROUP BY profile, ufi HAVING NOT bool_or(shown AND located)
