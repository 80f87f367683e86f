SELECT uni, count(*) AS name_rows,
       count(DISTINCT (rk, ufi, full_name, nt, lat_dd, long_dd, efctv_dt, term_dt_f, term_dt_n,
                       desig_cd, fc, cc_ft, adm1, name_rank, lang_cd, transl_cd, script_cd, display,
                       generic)) AS versions,
       count(DISTINCT ufi) AS features, min(line_no) AS first_line, max(line_no) AS last_line
FROM names WHERE uni IS NOT NULL GROUP BY uni HAVING count(*) > 1
