SELECT 'Country_Exports/' || export_name AS path, count(*) AS row_count,
       count(DISTINCT unique_feature_id) AS features,
       arg_min(unique_feature_id, sort_no) AS first_feature_id,
       arg_max(unique_feature_id, sort_no) AS last_feature_id
FROM (SELECT *, row_number() OVER (
          ORDER BY country_name, administrative_level, administrative_name, unique_feature_id
      ) AS sort_no
      FROM all_masters WHERE source = 'dump' AND profile = 'strict')
JOIN export_names USING (country_name)
GROUP BY export_name
