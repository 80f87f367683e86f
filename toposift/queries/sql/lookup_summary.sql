SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid_pattern'
            WHEN count(hit_no) = 0 THEN 'no_match' ELSE 'ok' END AS status,
       count(hit_no) AS hits, min(country_name) FILTER (hit_no = 1) AS first_country_name
FROM searches LEFT JOIN search_hits USING (request_id) GROUP BY request_id, valid
