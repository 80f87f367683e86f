SELECT as_of, ufi, any_value(COLUMNS(['uni', 'full_name', 'desig_cd', 'cc_ft']) ORDER BY place)
FROM periods, (VALUES (DATE '1980-01-01'), (DATE '2000-01-01'), (DATE '2020-01-01')) AS d (as_of)
WHERE NOT coalesce(since > as_of OR until <= as_of, false) GROUP BY as_of, ufi
