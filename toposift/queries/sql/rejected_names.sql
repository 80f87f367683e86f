SELECT profile, line_no, ufi, uni,
       CASE WHEN NOT administrative THEN 'designation' WHEN NOT shown THEN 'display'
            WHEN NOT located THEN 'coordinates' WHEN ufi IS NULL THEN 'no_feature_id' END AS reason
FROM judged WHERE reason IS NOT NULL
