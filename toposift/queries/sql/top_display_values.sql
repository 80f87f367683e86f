SELECT stage,
       row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, display)::INT AS rank_no,
       display, count(*) AS name_rows
FROM names, (VALUES ('administrative'), ('flagged')) AS stages (stage)
WHERE administrative AND display IS NOT NULL AND (stage <> 'flagged' OR display IN ('Y', 'y'))
GROUP BY stage, display QUALIFY rank_no <= 5
