SELECT country_code, count(*) FILTER (origin = 'division') AS divisions,
       count(*) FILTER (origin = 'country') AS country_rows,
       count(*) FILTER (origin = 'subdivision') AS subdivision_rows,
       CASE WHEN country_rows = 0 THEN 'unlisted' WHEN country_rows > 1 THEN 'repeated'
            WHEN count(short_name) = 0 THEN 'unnamed' WHEN divisions = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM (SELECT 'country' AS origin, country_code, short_name FROM countries
      UNION ALL SELECT 'division', cc_ft, NULL FROM divisions
      UNION ALL SELECT 'subdivision', country_code, NULL FROM codes)
WHERE country_code IS NOT NULL GROUP BY country_code
