SELECT profile, (SELECT count(*) FROM country_codes) AS countries_loaded,
       count(line_no) AS names_loaded,
       count(*) FILTER (j.administrative) AS administrative,
       count(*) FILTER (j.administrative AND shown) AS displayable,
       count(*) FILTER (j.administrative AND shown AND located) AS with_coordinates,
       count(DISTINCT ufi) FILTER (j.administrative AND shown AND located) AS features,
       coalesce(size, 0) AS master_rows,
       100.0 * master_rows / nullif(with_coordinates, 0) AS retained_pct
FROM (VALUES ('strict'), ('lenient')) AS profiles (profile)
LEFT JOIN judged j USING (profile)
LEFT JOIN (SELECT profile, count(*) AS size FROM all_masters WHERE source = 'dump' GROUP BY ALL)
    USING (profile)
GROUP BY profile, size
