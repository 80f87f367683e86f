WITH RECURSIVE moved AS MATERIALIZED (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
               AS is_placed
    FROM (SELECT ufi, full_name, desig_cd, d.cc_ft, key,
                 coalesce(repaired_latitude, d.latitude) AS latitude,
                 coalesce(repaired_longitude, d.longitude) AS longitude
          FROM divisions d LEFT JOIN repairs USING (ufi) LEFT JOIN keys ON text = full_name)
),
links AS MATERIALIZED (
    SELECT a.ufi AS one, b.ufi AS other
    FROM (FROM moved WHERE is_placed) a JOIN (FROM moved WHERE is_placed) b
    USING (cc_ft, desig_cd, key)
    WHERE round(2 * 6371000 * asin(least(1, sqrt(
              sin((a.phi - b.phi) / 2) ^ 2
              + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2)))) <= 3000
),
reached AS (
    SELECT ufi, ufi AS other FROM moved WHERE is_placed
    UNION
    SELECT ufi, links.other FROM reached JOIN links ON reached.other = one
)
SELECT ufi,
       CASE WHEN master_ufi = ufi THEN 'kept' WHEN is_placed THEN 'merged' ELSE 'quarantined' END
           AS outcome,
       master_ufi, full_name, desig_cd, cc_ft,
       (SELECT min(short_name) FROM countries WHERE country_code = cc_ft) AS country_name,
       latitude, longitude
FROM moved LEFT JOIN (SELECT ufi, min(other) AS master_ufi FROM reached GROUP BY ufi) USING (ufi)
