SELECT country_name, count(*) AS master_rows, count(DISTINCT country_code) AS codes, export_name,
       count(export_name) OVER (PARTITION BY export_name) AS sharing_names
FROM master LEFT JOIN export_names USING (country_name) GROUP BY country_name, export_name
