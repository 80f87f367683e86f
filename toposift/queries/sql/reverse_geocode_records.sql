WITH positions AS (
    SELECT record_id, radians(latitude) AS phi, radians(longitude) AS lam FROM records
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
pairs AS (
    SELECT record_id, ufi, full_name, desig_cd, cc_ft,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m
    FROM positions a JOIN placed b ON b.phi BETWEEN a.phi - 0.008 AND a.phi + 0.008
)
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY distance_m, ufi)::INT AS rank_no,
       * EXCLUDE record_id
FROM pairs WHERE distance_m <= 50000 QUALIFY rank_no <= 3
