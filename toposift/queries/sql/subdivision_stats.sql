SELECT (SELECT count(*) FROM subdivision_codes) AS rows_loaded, count(*) AS total_entries,
       count(*) FILTER (entry_kind = 'specific') AS specific_entries,
       count(*) FILTER (entry_kind = 'general') AS general_entries,
       count(DISTINCT country_code) AS countries
FROM subdivisions
