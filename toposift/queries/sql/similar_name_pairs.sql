WITH grams AS (
    SELECT *, len(all_grams) AS size, unnest(all_grams) AS gram
    FROM (SELECT cc_ft, key, list_distinct([substr(' ' || key || ' ', start, 3)
                                            FOR start IN range(1, length(key) + 1)]) AS all_grams
          FROM (SELECT DISTINCT cc_ft, key FROM spellings JOIN divisions USING (ufi)))
)
SELECT cc_ft, a.key AS key_a, b.key AS key_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (cc_ft, gram) WHERE a.key < b.key
GROUP BY cc_ft, a.key, b.key, a.size, b.size HAVING similarity >= 0.8
