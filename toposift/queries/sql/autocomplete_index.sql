SELECT cc_ft, typed_text,
       row_number() OVER (PARTITION BY cc_ft, typed_text ORDER BY desig_cd, key, ufi)::INT
           AS rank_no,
       ufi, full_name, count(*) OVER (PARTITION BY cc_ft, typed_text) AS matches
FROM (SELECT *, substr(key, 1, size) AS typed_text
      FROM divisions JOIN keys ON text = full_name, range(1, 7) AS sizes (size)
      WHERE cc_ft IS NOT NULL AND size <= length(key))
QUALIFY rank_no <= 5
