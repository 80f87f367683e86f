SELECT zoom, floor(latitude / size)::INT AS cell_row,
       floor(CASE longitude WHEN 180 THEN -180 ELSE longitude END / size)::INT AS cell_col,
       count(*) AS divisions, count(DISTINCT cc_ft) AS countries,
       first(ufi ORDER BY desig_cd, ufi) AS label_ufi,
       first(full_name ORDER BY desig_cd, ufi) AS label_name
FROM placed, (VALUES (0, 8), (1, 1), (2, 0.125)) AS zooms (zoom, size) GROUP BY ALL
