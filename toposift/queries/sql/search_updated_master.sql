WITH updated AS (
    SELECT * EXCLUDE (source, profile) FROM all_masters
    WHERE source = 'merged' AND profile = 'lenient'
), matching AS (
    SELECT pattern, administrative_name
    FROM (SELECT DISTINCT pattern FROM searches WHERE valid AND pattern <> ''),
         (SELECT DISTINCT administrative_name FROM updated)
    WHERE try(regexp_matches(administrative_name, pattern, 'i'))
)
SELECT request_id, row_number() OVER (
           PARTITION BY request_id
           ORDER BY country_name, administrative_level, administrative_name, unique_feature_id
       )::INT AS hit_no,
       unique_feature_id, country_name, administrative_level, administrative_name, latitude,
       longitude
FROM searches JOIN (SELECT * FROM updated JOIN matching USING (administrative_name)
                    UNION ALL SELECT *, '' FROM updated) USING (pattern)
WHERE (country = '' OR country = upper(country_code))
  AND (level = '' OR level = upper(administrative_level))
QUALIFY hit_no <= 20
