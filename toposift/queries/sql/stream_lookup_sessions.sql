WITH pauses AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
               PARTITION BY caller_id ORDER BY requested_at) AS pause
    FROM (SELECT DISTINCT * FROM division_requests WHERE caller_id IS NOT NULL)
)
SELECT caller_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS requests, count(*) FILTER (req_name <> '') AS name_searches
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (
                 PARTITION BY caller_id ORDER BY requested_at) AS session_no
      FROM pauses)
GROUP BY caller_id, session_no
