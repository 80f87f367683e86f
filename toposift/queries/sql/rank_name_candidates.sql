SELECT line_no, ufi, uni, type_priority, rank_priority, english_priority, tiered_priority,
       place::INT AS lenient_no, strict_no
FROM candidates LEFT JOIN (
    SELECT line_no, place::INT AS strict_no FROM all_candidates
    WHERE source = 'dump' AND profile = 'strict') USING (line_no)
