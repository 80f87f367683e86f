SELECT ufi, column_name, inherited_value, winner_line, line_no AS source_line
FROM (SELECT ufi, place, line_no, uni::VARCHAR AS uni, full_name, nt, cc_ft, adm1, name_rank,
             lang_cd, transl_cd, script_cd, generic,
             first(line_no) OVER (PARTITION BY ufi ORDER BY place) AS winner_line
      FROM candidates)
     UNPIVOT (inherited_value FOR column_name IN (
         uni, full_name, nt, cc_ft, adm1, name_rank, lang_cd, transl_cd, script_cd, generic))
QUALIFY place > 1 AND place = min(place) OVER (PARTITION BY ufi, column_name)
