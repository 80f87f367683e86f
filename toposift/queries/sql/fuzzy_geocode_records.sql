-- DuckDB counts edits in bytes. Each distinct code point of the typed key is therefore spelt as
-- one byte, and all other code points as one further byte, which leaves the distance as it is.
WITH typed AS (
    SELECT record_id, country, length(key) AS size, split(key, '') AS letters,
           list_distinct(letters) AS alphabet
    FROM records
),
distances AS (
    SELECT record_id, ufi, levenshtein(
               array_to_string([chr(list_position(alphabet, c) + 1) FOR c IN letters], ''),
               array_to_string([chr(coalesce(list_position(alphabet, c), 0) + 1)
                                FOR c IN split(key, '')], ''))::INT AS edits
    FROM typed, spellings JOIN divisions USING (ufi)
    WHERE (country IS NULL OR country = cc_ft) AND abs(size - length(key)) <= 2
),
closest AS (
    SELECT * FROM distances WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY record_id)
)
SELECT record_id, edits, count(DISTINCT ufi) AS matches, min(ufi) AS ufi
FROM records LEFT JOIN closest USING (record_id) GROUP BY record_id, edits
