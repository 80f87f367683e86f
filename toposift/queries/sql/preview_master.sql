SELECT row_number() OVER (
           ORDER BY country_name, administrative_level, administrative_name, unique_feature_id
       ) AS sort_no,
       country_name, administrative_level, administrative_name, latitude, longitude
FROM master QUALIFY sort_no <= 5
