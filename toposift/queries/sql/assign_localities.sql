SELECT ufi AS locality_ufi, division_ufi, division_name, distance_m
FROM localities LEFT JOIN (
    SELECT a.ufi, b.ufi AS division_ufi, b.full_name AS division_name,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m
    FROM placed_localities a JOIN placed b ON a.cc_ft = b.cc_ft AND b.desig_cd = 'ADM2'
    QUALIFY row_number() OVER (PARTITION BY a.ufi ORDER BY distance_m, b.ufi) = 1
) USING (ufi)
