SELECT lang_cd, word, language_rows, count(DISTINCT line_no) AS name_rows
FROM (SELECT *, unnest(split(key, ' ')) AS word
      FROM (SELECT lang_cd, line_no, key, count(*) OVER (PARTITION BY lang_cd) AS language_rows
            FROM names JOIN keys ON text = full_name WHERE lang_cd IS NOT NULL))
GROUP BY ALL HAVING 100 * name_rows >= language_rows
