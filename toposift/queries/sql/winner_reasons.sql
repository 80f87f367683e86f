SELECT w.ufi, w.line_no AS winner_line, r.line_no AS runner_up_line,
       CASE WHEN w.type_priority <> r.type_priority THEN 'name_type'
            WHEN w.rank_priority <> r.rank_priority THEN 'name_rank'
            WHEN w.english_priority <> r.english_priority THEN 'language'
            ELSE 'file_order' END AS decided_by,
       (SELECT count(DISTINCT t.full_name) FROM candidates t
        WHERE t.ufi = w.ufi AND t.type_priority = w.type_priority
          AND t.rank_priority = w.rank_priority AND t.english_priority = w.english_priority
       ) AS tied_names
FROM candidates w JOIN candidates r ON w.ufi = r.ufi AND w.place = 1 AND r.place = 2
