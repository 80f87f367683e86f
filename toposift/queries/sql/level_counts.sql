SELECT administrative_level, count(DISTINCT unique_feature_id) AS features,
       count(*) AS master_rows,
       row_number() OVER (ORDER BY features DESC, administrative_level)::INT AS count_no,
       row_number() OVER (ORDER BY administrative_level)::INT AS label_no
FROM master GROUP BY administrative_level
