SELECT ufi, CASE WHEN s.line_no IS NULL THEN 'dropped'
                 WHEN l.display NOT IN ('Y', 'y') THEN 'display' ELSE 'language' END AS cause,
       l.line_no AS lenient_line, s.line_no AS strict_line,
       l.full_name AS lenient_name, s.full_name AS strict_name
FROM candidates l LEFT JOIN (
    SELECT * FROM all_candidates WHERE source = 'dump' AND profile = 'strict' AND place = 1
) s USING (ufi)
WHERE l.place = 1 AND l.line_no IS DISTINCT FROM s.line_no
