SELECT country AS filter_country, level AS filter_level, pattern,
       count(DISTINCT request_id) AS requests, count(DISTINCT caller_id) AS callers,
       max(requested_at) AS last_requested_at
FROM searches JOIN division_requests USING (request_id) ANTI JOIN search_hits USING (request_id)
WHERE valid GROUP BY ALL
