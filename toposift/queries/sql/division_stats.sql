SELECT count(*) AS total_divisions, count(DISTINCT country_code) AS countries,
       count(DISTINCT administrative_level) AS levels
FROM master
