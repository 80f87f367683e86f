SELECT country_code, country_name, administrative_level, count(*) AS divisions
FROM master WHERE country_code IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL
