SELECT word, ufi, count(DISTINCT line_no) AS name_rows,
       count(*) OVER (PARTITION BY word) AS word_divisions
FROM (SELECT ufi, line_no, unnest(split(key, ' ')) AS word
      FROM candidates JOIN keys ON text = full_name)
GROUP BY word, ufi
