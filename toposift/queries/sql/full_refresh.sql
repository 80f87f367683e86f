WITH strict_master AS (SELECT * FROM all_masters WHERE source = 'dump' AND profile = 'strict'),
summary AS (
    SELECT DISTINCT country_code, country_name FROM strict_master
    WHERE country_code IS NOT NULL AND country_name IS NOT NULL
)
SELECT 'report' AS kind, 'All_Admin_Divisions' AS dataset, count(*) AS row_count,
       count(DISTINCT unique_feature_id) AS features
FROM strict_master
UNION ALL
SELECT 'report', administrative_level || '_Divisions', count(*), count(DISTINCT unique_feature_id)
FROM strict_master WHERE administrative_level IN ('ADM1', 'ADM2', 'ADM3', 'ADM4', 'ADMD')
GROUP BY administrative_level
UNION ALL
SELECT 'report', 'Country_Summary', count(*), NULL FROM summary
UNION ALL
SELECT 'report', 'Top_30_Countries', least(count(*), 30), NULL FROM summary
UNION ALL
SELECT 'export', export_name, count(*), count(DISTINCT unique_feature_id)
FROM strict_master JOIN export_names USING (country_name) GROUP BY export_name
