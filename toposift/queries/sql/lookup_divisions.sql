SELECT filter_country, filter_level, requests, unique_feature_id, country_name,
       administrative_level, administrative_name, latitude, longitude
FROM (SELECT country AS filter_country, level AS filter_level, count(*) AS requests
      FROM searches WHERE country <> '' AND pattern = '' GROUP BY ALL)
JOIN master ON upper(country_code) = filter_country
WHERE filter_level IN ('', upper(administrative_level))
