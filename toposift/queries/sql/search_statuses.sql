SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid_pattern'
            WHEN count(hit_no) = 0 THEN 'no_match' ELSE 'ok' END AS status,
       least(count(hit_no), 20) AS listed
FROM searches LEFT JOIN search_hits USING (request_id) GROUP BY request_id, valid
