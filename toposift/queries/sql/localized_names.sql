SELECT ufi, c.lang_cd, line_no, c.uni, c.full_name, c.nt, c.script_cd,
       c.full_name = d.full_name AS is_master_name
FROM candidates c JOIN divisions d USING (ufi)
WHERE c.lang_cd IS NOT NULL AND c.full_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ufi, c.lang_cd ORDER BY place) = 1
