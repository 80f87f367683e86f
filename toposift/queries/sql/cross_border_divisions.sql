WITH pieces AS (
    SELECT ufi, full_name, generate_subscripts(split(cc_ft, ','), 1) AS piece_no,
           regexp_replace(unnest(split(cc_ft, ',')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               AS country_code
    FROM divisions WHERE cc_ft LIKE '%,%'
)
SELECT ufi, country_code,
       row_number() OVER (PARTITION BY ufi ORDER BY min(piece_no))::INT AS list_no,
       count(*) OVER (PARTITION BY ufi)::INT AS countries, min(short_name) AS country_name,
       p.full_name
FROM pieces p LEFT JOIN countries USING (country_code) WHERE country_code <> ''
GROUP BY ufi, country_code, p.full_name
