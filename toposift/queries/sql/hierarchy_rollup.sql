SELECT (3 - bit_count(grouping(cc_ft, adm1, desig_cd)))::INT AS depth, cc_ft, adm1, desig_cd,
       count(*) AS divisions, coalesce(sum(candidates), 0)::BIGINT AS name_rows,
       count(*) FILTER (nt = 'N') AS approved
FROM divisions GROUP BY ROLLUP (cc_ft, adm1, desig_cd)
