SELECT ufi, uni, full_name, nt, latitude, longitude, desig_cd, cc_ft, adm1, name_rank, lang_cd,
       transl_cd, script_cd, generic, line_no
FROM candidates WHERE place = 1
