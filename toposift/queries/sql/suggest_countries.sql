-- DuckDB counts edits in bytes, so the code points are first respelt as single bytes.
WITH typed AS (
    SELECT DISTINCT request_id, split(key, '') AS letters, list_distinct(letters) AS alphabet
    FROM country_requests JOIN keys ON text = query_text
    WHERE request_id IN (SELECT request_id FROM country_answers WHERE status = 'not_found')
)
SELECT DISTINCT request_id, country_code, country_short_name, levenshtein(
           array_to_string([chr(list_position(alphabet, c) + 1) FOR c IN letters], ''),
           array_to_string([chr(coalesce(list_position(alphabet, c), 0) + 1)
                            FOR c IN split(key, '')], ''))::INT AS edits
FROM typed, (SELECT DISTINCT country_code, country_short_name, key
             FROM subdivisions JOIN keys ON text = country_short_name)
WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY request_id)
