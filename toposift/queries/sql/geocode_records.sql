WITH matches AS (
    SELECT record_id, count(*) OVER (PARTITION BY record_id) AS matches,
           ufi, full_name, d.latitude, d.longitude
    FROM records r JOIN spellings USING (key) JOIN divisions d USING (ufi)
    LEFT JOIN keys own ON own.text = full_name
    WHERE country IS NULL OR country = cc_ft
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY own.key IS DISTINCT FROM r.key, desig_cd, ufi) = 1
)
SELECT record_id, coalesce(m.matches, 0) AS matches, ufi, full_name, m.latitude, m.longitude
FROM records LEFT JOIN matches m USING (record_id)
