SELECT e.ufi, ended_on, old_name, any_value(full_name ORDER BY place) AS new_name
FROM (SELECT DISTINCT ufi, name_end AS ended_on, full_name AS old_name FROM periods
      WHERE name_end IS NOT NULL AND full_name IS NOT NULL) e
LEFT JOIN periods p
    ON p.ufi = e.ufi AND NOT coalesce(since > ended_on OR until <= ended_on, false)
GROUP BY ALL
