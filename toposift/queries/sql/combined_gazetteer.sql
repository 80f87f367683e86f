SELECT ufi, 'division' AS kind, ufi IN (SELECT ufi FROM all_localities) AS in_both,
       uni, full_name, desig_cd, cc_ft, adm1, latitude, longitude
FROM divisions
UNION ALL
SELECT ufi, 'locality', false, uni, full_name, desig_cd, cc_ft, adm1, latitude, longitude
FROM localities
