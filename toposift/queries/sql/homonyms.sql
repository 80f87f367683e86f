SELECT cc_ft, key AS name_key, count(*) AS divisions, count(DISTINCT desig_cd) AS levels,
       count(DISTINCT adm1) AS first_order_codes, count(DISTINCT full_name) AS spellings,
       min(ufi) AS first_ufi
FROM divisions JOIN keys ON text = full_name WHERE cc_ft IS NOT NULL
GROUP BY cc_ft, key HAVING count(*) > 1
