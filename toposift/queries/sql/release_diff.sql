WITH compared AS (
    SELECT ufi, CASE WHEN o.candidates IS NULL THEN 'added'
                     WHEN n.candidates IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           concat_ws(',',
               CASE WHEN o.uni IS DISTINCT FROM n.uni THEN 'uni' END,
               CASE WHEN o.full_name IS DISTINCT FROM n.full_name THEN 'full_name' END,
               CASE WHEN o.nt IS DISTINCT FROM n.nt THEN 'nt' END,
               CASE WHEN o.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
               CASE WHEN o.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
               CASE WHEN o.desig_cd IS DISTINCT FROM n.desig_cd THEN 'desig_cd' END,
               CASE WHEN o.cc_ft IS DISTINCT FROM n.cc_ft THEN 'cc_ft' END,
               CASE WHEN o.adm1 IS DISTINCT FROM n.adm1 THEN 'adm1' END,
               CASE WHEN o.name_rank IS DISTINCT FROM n.name_rank THEN 'name_rank' END,
               CASE WHEN o.lang_cd IS DISTINCT FROM n.lang_cd THEN 'lang_cd' END,
               CASE WHEN o.transl_cd IS DISTINCT FROM n.transl_cd THEN 'transl_cd' END,
               CASE WHEN o.script_cd IS DISTINCT FROM n.script_cd THEN 'script_cd' END,
               CASE WHEN o.generic IS DISTINCT FROM n.generic THEN 'generic' END) AS differing,
           o.full_name AS old_name, n.full_name AS new_name
    FROM divisions o FULL JOIN (
        SELECT * FROM all_divisions WHERE source = 'merged' AND profile = 'lenient') n USING (ufi)
)
SELECT ufi, change_kind, CASE WHEN change_kind = 'changed' THEN differing END AS changed_columns,
       old_name, new_name
FROM compared WHERE differing <> ''
