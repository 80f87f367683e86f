SELECT ufi, d.full_name,
       coalesce(list(c.full_name ORDER BY place) FILTER (c.full_name <> d.full_name), [])
           AS alternates,
       len(alternates)::INT AS alternate_count
FROM divisions d
JOIN (SELECT ufi, full_name, min(place) AS place FROM candidates GROUP BY ALL) c USING (ufi)
GROUP BY ufi, d.full_name
