SELECT country_code, country_name, administrative_level, count(*) AS divisions
FROM all_masters
WHERE source = 'merged' AND profile = 'lenient'
  AND country_code IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL
