SELECT d.cc_ft, c.lang_cd, count(DISTINCT ufi) AS divisions, count(*) FILTER (place = 1) AS won,
       count(DISTINCT ufi) / country_size AS coverage
FROM candidates c
JOIN (SELECT *, count(*) OVER (PARTITION BY cc_ft) AS country_size FROM divisions) d USING (ufi)
WHERE d.cc_ft IS NOT NULL AND c.lang_cd IS NOT NULL GROUP BY d.cc_ft, c.lang_cd, country_size
