SELECT code AS subdivision_code, count(*) FILTER (desig_cd IS NULL) AS listed_rows,
       count(*) FILTER (desig_cd = 'ADM1') AS first_order,
       count(*) FILTER (desig_cd <> 'ADM1') AS other_divisions,
       CASE WHEN listed_rows = 0 THEN 'unlisted' WHEN first_order = 0 THEN 'no_feature'
            WHEN first_order > 1 THEN 'several_features'
            WHEN list_contains(list(key) FILTER (desig_cd IS NULL),
                               min(key) FILTER (desig_cd = 'ADM1')) THEN 'ok'
            ELSE 'name_differs' END AS status
FROM (SELECT adm1 AS code, desig_cd, full_name AS text FROM divisions
      UNION ALL SELECT code, NULL, name FROM codes) LEFT JOIN keys USING (text)
WHERE code NOT LIKE '%-000' GROUP BY code
