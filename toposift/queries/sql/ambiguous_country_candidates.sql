SELECT * FROM country_choices QUALIFY count(*) OVER (PARTITION BY request_id) > 1
