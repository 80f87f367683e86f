SELECT request_id, hit_no::INT AS hit_no, unique_feature_id, country_name, administrative_level,
       administrative_name, latitude, longitude
FROM search_hits WHERE hit_no <= 20
