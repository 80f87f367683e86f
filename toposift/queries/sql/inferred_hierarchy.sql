WITH RECURSIVE members AS (
    SELECT * FROM placed WHERE desig_cd IN ('ADM1', 'ADM2', 'ADM3', 'ADM4')
),
parents AS (
    SELECT a.ufi, first(b.ufi ORDER BY b.desig_cd DESC, round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2)))), b.ufi) AS parent_ufi
    FROM members a
    LEFT JOIN members b ON a.cc_ft = b.cc_ft AND a.adm1 = b.adm1 AND b.desig_cd < a.desig_cd
    GROUP BY a.ufi
),
lines AS (
    SELECT ufi, parent_ufi, ufi AS root_ufi, [ufi] AS ancestry FROM parents WHERE parent_ufi IS NULL
    UNION ALL
    SELECT p.ufi, p.parent_ufi, root_ufi, list_append(ancestry, p.ufi)
    FROM parents p JOIN lines ON lines.ufi = p.parent_ufi
)
SELECT * FROM lines
