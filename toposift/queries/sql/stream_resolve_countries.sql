SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, status, count(*) AS requests,
       count(DISTINCT caller_id) AS callers, count(DISTINCT country_code) AS countries
FROM country_answers GROUP BY ALL
