WITH delivered AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam,
           ufi IN (SELECT ufi FROM divisions) AS known
    FROM all_divisions WHERE source = 'delivered' AND profile = 'lenient'
),
matches AS (
    SELECT a.ufi, b.ufi AS match,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m
    FROM (SELECT *, trim(regexp_replace(lower(regexp_replace(
                        strip_accents(full_name), '([\p{Lu}\p{Ll}])Σ($|\PL)', '\1ς\2', 'g')),
                        '[^\pL\p{Nd}]+', ' ', 'g')) AS key
          FROM delivered
          WHERE NOT known AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0)) a
    JOIN keyed_places b USING (cc_ft, desig_cd, key)
    WHERE distance_m <= 3000
    QUALIFY row_number() OVER (PARTITION BY a.ufi ORDER BY distance_m, b.ufi) = 1
),
judged_deliveries AS (
    SELECT ufi, full_name, cc_ft,
           CASE WHEN known THEN 'known_id' WHEN match IS NULL THEN 'added' ELSE 'duplicate' END
               AS outcome,
           CASE WHEN known THEN ufi ELSE match END AS stored_ufi, distance_m
    FROM delivered LEFT JOIN matches USING (ufi)
)
SELECT j.*, count(unique_feature_id) AS master_rows
FROM judged_deliveries j LEFT JOIN all_masters
    ON unique_feature_id = ufi AND profile = 'lenient'
   AND source = CASE outcome WHEN 'known_id' THEN 'dump' WHEN 'added' THEN 'delivered' END
GROUP BY ALL
