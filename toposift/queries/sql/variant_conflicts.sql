WITH claims AS (
    SELECT *, value <> first(value) OVER (PARTITION BY ufi, attribute ORDER BY place) AS dissents
    FROM (SELECT ufi, place, line_no, desig_cd, cc_ft, adm1,
                 dense_rank() OVER (ORDER BY latitude, longitude)::VARCHAR AS coordinates
          FROM candidates)
         UNPIVOT (value FOR attribute IN (desig_cd, cc_ft, adm1, coordinates))
)
SELECT ufi, attribute, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (dissents) AS dissenting_rows,
       min(line_no) FILTER (dissents) AS first_dissenting_line
FROM claims GROUP BY ufi, attribute HAVING distinct_values > 1
