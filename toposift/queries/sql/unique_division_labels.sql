WITH qualified AS (
    SELECT ufi, full_name, key,
           [coalesce((SELECT min(short_name) FROM countries WHERE country_code = cc_ft), cc_ft),
            (SELECT min(name) FROM codes WHERE code = adm1 AND code NOT LIKE '%-000'),
            desig_cd, ufi::VARCHAR] AS qualifiers
    FROM divisions JOIN keys ON text = full_name
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY key) - 1 AS namesakes,
           CASE WHEN count(*) OVER (PARTITION BY key) = 1 THEN 0
                WHEN count(*) OVER (PARTITION BY key, qualifiers[:1]) = 1 THEN 1
                WHEN count(*) OVER (PARTITION BY key, qualifiers[:2]) = 1 THEN 2
                WHEN count(*) OVER (PARTITION BY key, qualifiers[:3]) = 1 THEN 3
                ELSE 4 END AS depth
    FROM qualified
)
SELECT ufi,
       array_to_string([coalesce(part, '?') FOR part IN [full_name] || qualifiers[:depth]], ', ')
           AS label,
       depth, namesakes
FROM measured
