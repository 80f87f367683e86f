SELECT request_id,
       first_value(country_short_name) OVER (
           PARTITION BY request_id ORDER BY country_code, subdivision_code, country_short_name
       ) AS heading,
       count(*) OVER (PARTITION BY request_id) AS total,
       country_code, country_short_name, subdivision_code, subdivision_name
FROM country_matches WHERE entry_kind = 'specific'
