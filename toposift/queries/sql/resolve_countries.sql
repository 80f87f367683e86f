SELECT * EXCLUDE (requested_at, caller_id) FROM country_answers WHERE status <> 'blank'
