SELECT try_cast(regexp_extract(piece, '[0-9]+') AS INT) AS context, desig_cd,
       count(DISTINCT line_no) AS name_rows, count(DISTINCT ufi) AS features
FROM (SELECT *, unnest(split(display, ',')) AS piece FROM candidates)
WHERE regexp_full_match(piece, '[\pZ\t-\r\x85]*[0-9]{1,9}[\pZ\t-\r\x85]*') GROUP BY ALL
