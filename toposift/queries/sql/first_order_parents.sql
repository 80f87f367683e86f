SELECT d.ufi, d.adm1, count(p.ufi) AS parents, min(p.ufi) AS parent_ufi,
       first(p.full_name ORDER BY p.ufi) AS parent_name,
       (SELECT min(name) FROM codes WHERE code = d.adm1 AND code NOT LIKE '%-000') AS listed_name
FROM divisions d
LEFT JOIN (SELECT * FROM divisions WHERE desig_cd = 'ADM1' AND adm1 NOT LIKE '%-000') p
    ON p.cc_ft = d.cc_ft AND p.adm1 = d.adm1
WHERE d.desig_cd NOT LIKE 'ADM1%' GROUP BY d.ufi, d.adm1
