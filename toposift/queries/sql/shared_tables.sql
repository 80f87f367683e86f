WITH
-- The texts that stand for a missing value.
markers AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
),
countries AS (
    SELECT CASE WHEN NOT list_contains(missing, COLUMNS(* EXCLUDE missing))
                THEN COLUMNS(* EXCLUDE missing) END
    FROM country_codes, markers
),
codes AS (
    SELECT * RENAME (first_order_administrative_subdivision_code AS code)
    FROM (SELECT CASE WHEN NOT list_contains(missing, COLUMNS(* EXCLUDE missing))
                      THEN COLUMNS(* EXCLUDE missing) END
          FROM subdivision_codes, markers)
),
subdivisions AS (
    SELECT s.country_code, c.short_name AS country_short_name, c.full_name AS country_full_name,
           s.code AS subdivision_code, s.name AS subdivision_name,
           s.genc_short_urn_based_identifier,
           CASE WHEN s.code LIKE '%-000' THEN 'general'
                WHEN s.code IS NOT NULL THEN 'specific' END AS entry_kind
    FROM codes s LEFT JOIN countries c ON s.country_code IS NOT DISTINCT FROM c.country_code
),

-- The change feed, and the dump with it applied.
valid_changes AS (
    SELECT DISTINCT * FROM name_changes
    WHERE uni IS NOT NULL AND op IN ('insert', 'update', 'delete')
),
latest_changes AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY uni ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_names AS (
    SELECT 'dump' AS origin, line_no AS origin_id, * EXCLUDE line_no
    FROM admin_names ANTI JOIN latest_changes USING (uni)
    UNION ALL
    SELECT 'change', * EXCLUDE (changed_at, published_at, op)
    FROM latest_changes WHERE op <> 'delete'
),

-- Delivered files.
dump_columns AS (
    SELECT ['rk', 'ufi', 'uni', 'full_name', 'nt', 'lat_dd', 'long_dd', 'efctv_dt', 'term_dt_f',
            'term_dt_n', 'desig_cd', 'fc', 'cc_ft', 'adm1', 'name_rank', 'lang_cd', 'transl_cd',
            'script_cd', 'display', 'generic'] AS expected
),
headers AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(header, name)] AS absent,
           list_has_all(['display', 'rk', 'fc', 'efctv_dt', 'term_dt_f', 'term_dt_n'], absent)
               AS lenient_ok
    FROM (SELECT file_name, min(line_id) AS header_id,
                 split(regexp_replace(arg_min(line_text, line_id), '^\x{FEFF}', ''), chr(9))
                     AS header
          FROM dump_lines GROUP BY file_name), dump_columns
),
split_lines AS (
    SELECT line_id, file_name, header, lenient_ok,
           regexp_full_match(line_text || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*|)\t)+') AS quotes_ok,
           [CASE WHEN NOT list_contains(missing, field) THEN field END FOR field IN
               [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END FOR raw IN
                   regexp_extract_all(line_text || chr(9), '("([^"]|"")*"|[^"\t][^\t]*|)\t', 1)]
           ] AS fields
    FROM dump_lines JOIN headers USING (file_name), markers
    WHERE line_id <> header_id AND line_text <> ''
),
named_fields AS (
    SELECT line_id, list_contains(header, 'display') AS has_display,
           fields[list_position(header, 'rk')] AS rk,
           fields[list_position(header, 'ufi')] AS ufi,
           fields[list_position(header, 'uni')] AS uni,
           fields[list_position(header, 'full_name')] AS full_name,
           fields[list_position(header, 'nt')] AS nt,
           fields[list_position(header, 'lat_dd')] AS lat_dd,
           fields[list_position(header, 'long_dd')] AS long_dd,
           fields[list_position(header, 'efctv_dt')] AS efctv_dt,
           fields[list_position(header, 'term_dt_f')] AS term_dt_f,
           fields[list_position(header, 'term_dt_n')] AS term_dt_n,
           fields[list_position(header, 'desig_cd')] AS desig_cd,
           fields[list_position(header, 'fc')] AS fc,
           fields[list_position(header, 'cc_ft')] AS cc_ft,
           fields[list_position(header, 'adm1')] AS adm1,
           fields[list_position(header, 'name_rank')] AS name_rank,
           fields[list_position(header, 'lang_cd')] AS lang_cd,
           fields[list_position(header, 'transl_cd')] AS transl_cd,
           fields[list_position(header, 'script_cd')] AS script_cd,
           fields[list_position(header, 'display')] AS display,
           fields[list_position(header, 'generic')] AS generic
    FROM split_lines
),
line_statuses AS (
    SELECT line_id, file_name,
           CASE WHEN NOT lenient_ok THEN 'bad_header'
                WHEN NOT quotes_ok THEN 'bad_quote'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN list_bool_or([NOT regexp_full_match(id, '[+-]?[0-9]+')
                                   OR try_cast(id AS BIGINT) IS NULL
                                   FOR id IN [ufi, uni] IF id IS NOT NULL]) THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM split_lines JOIN named_fields USING (line_id)
),
delivered_names AS (
    SELECT f.* REPLACE (try_cast(ufi AS BIGINT) AS ufi, try_cast(uni AS BIGINT) AS uni)
    FROM named_fields f JOIN line_statuses USING (line_id) WHERE status = 'ok'
),

-- Every source of names goes through the same rules.
all_stored_names AS NOT MATERIALIZED (
    SELECT 'dump' AS source, true AS has_display, * FROM admin_names
    UNION ALL BY NAME
    SELECT 'localities' AS source, true AS has_display, * FROM locality_names
    UNION ALL BY NAME
    SELECT 'delivered' AS source, * RENAME (line_id AS line_no) FROM delivered_names
    UNION ALL BY NAME
    SELECT 'edits' AS source, true AS has_display,
           * EXCLUDE (changed_at, published_at, op) RENAME (change_id AS line_no)
    FROM valid_changes
    UNION ALL BY NAME
    SELECT 'merged' AS source, true AS has_display, * EXCLUDE (origin, origin_id),
           row_number() OVER (ORDER BY origin = 'change', origin_id) AS line_no
    FROM merged_names
),
all_names AS NOT MATERIALIZED (
    SELECT * EXCLUDE numbers, numbers[1] AS latitude, numbers[2] AS longitude,
           coalesce(numbers[3], 999) AS rank_priority,
           CASE nt WHEN 'N' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 WHEN 'V' THEN 4 ELSE 999 END
               AS type_priority,
           CASE WHEN lang_cd = 'eng' THEN 1 ELSE 2 END AS english_priority,
           CASE WHEN lang_cd = 'eng' THEN 1
                WHEN lang_cd IN ('spa', 'fra', 'deu', 'ita', 'por', 'rus', 'ara', 'zho', 'jpn',
                                 'hin') THEN 2
                ELSE 3 END AS tiered_priority,
           coalesce(regexp_matches(desig_cd, '^ADM[1234D]'), false) AS administrative,
           latitude IS NOT NULL AND longitude IS NOT NULL AS located
    FROM (
        SELECT *, [CASE WHEN regexp_full_match(
                            text,
                            '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[\s\v]*')
                        THEN try_cast(text AS DOUBLE) END
                   FOR text IN [lat_dd, long_dd, name_rank]] AS numbers
        FROM (
            SELECT source, has_display, line_no, ufi, uni,
                   CASE WHEN NOT list_contains(
                            missing,
                            COLUMNS(* EXCLUDE (source, has_display, line_no, ufi, uni, missing)))
                        THEN COLUMNS(* EXCLUDE (source, has_display, line_no, ufi, uni, missing))
                   END
            FROM all_stored_names, markers))
),
all_judged AS NOT MATERIALIZED (
    SELECT *, CASE WHEN profile = 'strict' THEN coalesce(display IN ('Y', 'y'), false)
                   ELSE display IS NOT NULL OR NOT has_display END AS shown,
           CASE WHEN profile = 'strict' THEN tiered_priority ELSE english_priority END
               AS language_priority
    FROM all_names, (VALUES ('strict'), ('lenient')) AS profiles (profile)
),
all_candidates AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
               PARTITION BY source, profile, ufi
               ORDER BY type_priority, rank_priority, language_priority, line_no) AS place
    FROM all_judged WHERE ufi IS NOT NULL AND shown AND located
                      AND (administrative OR source = 'localities')
),
all_divisions AS NOT MATERIALIZED (
    SELECT source, profile, ufi,
           any_value(COLUMNS(['uni', 'full_name', 'nt']) ORDER BY place),
           any_value(COLUMNS(['latitude', 'longitude']) ORDER BY place),
           any_value(COLUMNS(['desig_cd', 'cc_ft', 'adm1', 'name_rank', 'lang_cd', 'transl_cd',
                              'script_cd', 'generic']) ORDER BY place),
           count(*) AS candidates
    FROM all_candidates GROUP BY source, profile, ufi
),
all_masters AS NOT MATERIALIZED (
    SELECT source, profile, c.country_code, c.short_name AS country_name,
           c.full_name AS country_full_name, desig_cd AS administrative_level,
           d.full_name AS administrative_name, adm1 AS adm1_code, latitude, longitude,
           ufi AS unique_feature_id, uni AS unique_name_id, nt AS name_type, name_rank,
           lang_cd AS language_code, transl_cd AS transliteration_code, script_cd AS script_code,
           generic AS generic_term
    FROM all_divisions d LEFT JOIN countries c ON d.cc_ft IS NOT DISTINCT FROM c.country_code
),

-- The administrative dump under the lenient rules.
names AS (SELECT * FROM all_names WHERE source = 'dump'),
judged AS (SELECT * FROM all_judged WHERE source = 'dump'),
candidates AS (SELECT * FROM all_candidates WHERE source = 'dump' AND profile = 'lenient'),
divisions AS (
    SELECT * EXCLUDE (source, profile) FROM all_divisions
    WHERE source = 'dump' AND profile = 'lenient'
),
master AS (
    SELECT * EXCLUDE (source, profile) FROM all_masters
    WHERE source = 'dump' AND profile = 'lenient'
),
export_names AS (
    SELECT DISTINCT short_name AS country_name,
           coalesce(nullif(regexp_replace(
               regexp_replace(short_name, '[^\pL\p{Nd}\pZ\t-\r\x85]', '', 'g'),
               '[\pZ\t-\r\x85]+$', ''), ''), '_') AS export_name
    FROM countries WHERE short_name IS NOT NULL
),
country_totals AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, country_code, country_name)::INT AS rank_no,
           country_code, country_name,
           count(*) FILTER (administrative_level = 'ADM1') AS adm1,
           count(*) FILTER (administrative_level = 'ADM2') AS adm2,
           count(*) FILTER (administrative_level = 'ADM3') AS adm3,
           count(*) FILTER (administrative_level = 'ADM4') AS adm4,
           count(*) FILTER (administrative_level = 'ADMD') AS admd,
           count(*) FILTER (length(administrative_level) > 4) AS other_levels,
           count(*) AS total
    FROM master WHERE country_code IS NOT NULL AND country_name IS NOT NULL
    GROUP BY country_code, country_name
),
subdivision_totals AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, country_code, country_short_name)::INT
               AS rank_no,
           country_code, country_short_name, count(*) AS number_of_subdivisions
    FROM subdivisions
    WHERE entry_kind = 'specific' AND country_code IS NOT NULL AND country_short_name IS NOT NULL
    GROUP BY country_code, country_short_name
),
periods AS (
    SELECT * EXCLUDE days, days[1] AS since, days[2] AS name_end, least(days[2], days[3]) AS until
    FROM (SELECT *, [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                          THEN try_cast(text AS DATE) END
                     FOR text IN [efctv_dt, term_dt_n, term_dt_f]] AS days
          FROM candidates)
),

-- The key of every text that is compared by key. A word's last sigma has its own lower case.
keys AS (
    SELECT text, trim(regexp_replace(
               lower(regexp_replace(strip_accents(text), '([\p{Lu}\p{Ll}])Σ($|\PL)', '\1ς\2', 'g')),
               '[^\pL\p{Nd}]+', ' ', 'g')) AS key
    FROM (SELECT full_name AS text FROM admin_names
          UNION SELECT name FROM subdivision_codes
          UNION SELECT short_name FROM country_codes
          UNION SELECT query_text FROM country_requests
          UNION SELECT place_text FROM place_records)
    WHERE key <> ''
),
spellings AS (SELECT DISTINCT ufi, key FROM candidates JOIN keys ON text = full_name),
records AS (
    SELECT DISTINCT r.*, key,
           nullif(upper(regexp_replace(country_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                  '') AS country
    FROM place_records r LEFT JOIN keys ON text = place_text
),

-- Positions, with latitude and longitude in radians as phi and lam.
placed AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam FROM divisions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
all_localities AS (
    SELECT * FROM all_divisions WHERE source = 'localities' AND profile = 'lenient'
),
localities AS (SELECT * FROM all_localities ANTI JOIN divisions USING (ufi)),
placed_localities AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam FROM localities
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
centres AS (
    SELECT cc_ft, atan2(z, sqrt(x * x + y * y)) AS phi, atan2(y, x) AS lam
    FROM (SELECT cc_ft, median(cos(phi) * cos(lam)) AS x, median(cos(phi) * sin(lam)) AS y,
                 median(sin(phi)) AS z
          FROM placed GROUP BY cc_ft HAVING count(*) >= 10)
    WHERE x <> 0 OR y <> 0 OR z <> 0
),
centre_distances AS (
    SELECT ufi, cc_ft, latitude, longitude,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m,
           5 * median(distance_m) OVER (PARTITION BY cc_ft) AS far_m
    FROM placed a JOIN centres b USING (cc_ft)
),
outliers AS (
    SELECT ufi, cc_ft, latitude, longitude, 'far' AS problem, distance_m
    FROM centre_distances WHERE distance_m > far_m
    UNION ALL
    SELECT ufi, cc_ft, latitude, longitude,
           CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero' ELSE 'out_of_range' END, NULL
    FROM divisions ANTI JOIN placed USING (ufi)
),
tried_repairs AS (
    SELECT *, radians(repaired_latitude) AS phi, radians(repaired_longitude) AS lam
    FROM (SELECT ufi, cc_ft, latitude, longitude,
                 unnest(['swapped', 'latitude_sign', 'longitude_sign']) AS slip,
                 unnest([longitude, -latitude, latitude]) AS repaired_latitude,
                 unnest([latitude, longitude, -longitude]) AS repaired_longitude
          FROM outliers WHERE problem <> 'zero')
    WHERE abs(repaired_latitude) <= 90 AND abs(repaired_longitude) <= 180
),
repairs AS (
    SELECT ufi, cc_ft, latitude, longitude,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m,
           slip, repaired_latitude, repaired_longitude
    FROM tried_repairs a JOIN centres b USING (cc_ft)
    JOIN (SELECT DISTINCT cc_ft, far_m FROM centre_distances) USING (cc_ft)
    WHERE distance_m <= far_m
    QUALIFY row_number() OVER (PARTITION BY ufi ORDER BY distance_m, slip) = 1
),
keyed_places AS (SELECT * FROM placed JOIN keys ON text = full_name),
duplicate_pairs AS (
    SELECT a.ufi AS ufi_a, b.ufi AS ufi_b, key AS name_key,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))))::BIGINT AS distance_m
    FROM keyed_places a JOIN keyed_places b USING (cc_ft, desig_cd, key)
    WHERE a.ufi < b.ufi AND distance_m <= 3000
),

-- The two lookups.
searches AS (
    SELECT DISTINCT request_id, upper(coalesce(req_country, '')) AS country,
           upper(coalesce(req_level, '')) AS level, coalesce(req_name, '') AS pattern,
           try(regexp_matches('', pattern)) IS NOT NULL AS valid
    FROM division_requests
),
name_hits AS (
    SELECT pattern, administrative_name
    FROM (SELECT DISTINCT pattern FROM searches WHERE valid AND pattern <> ''),
         (SELECT DISTINCT administrative_name FROM master)
    WHERE try(regexp_matches(administrative_name, pattern, 'i'))
),
search_hits AS (
    SELECT request_id, m.* EXCLUDE pattern, row_number() OVER (
               PARTITION BY request_id
               ORDER BY country_name, administrative_level, administrative_name, unique_feature_id
           ) AS hit_no
    FROM searches JOIN (SELECT * FROM master JOIN name_hits USING (administrative_name)
                        UNION ALL SELECT *, '' FROM master) m USING (pattern)
    WHERE (country = '' OR country = upper(country_code))
      AND (level = '' OR level = upper(administrative_level))
),
country_queries AS (
    SELECT DISTINCT request_id, requested_at, caller_id,
           upper(regexp_replace(coalesce(query_text, ''),
                                '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS query
    FROM country_requests
),
country_tiers AS (
    SELECT *, CASE WHEN country_code = query THEN 1
                   WHEN try(regexp_matches(upper(country_short_name), query)) THEN 2
                   WHEN try(regexp_matches(upper(country_full_name), query)) THEN 3 END AS tier
    FROM (SELECT DISTINCT query FROM country_queries WHERE query <> ''),
         (SELECT DISTINCT country_code, country_short_name, country_full_name FROM subdivisions)
    QUALIFY tier = min(tier) OVER (PARTITION BY query)
),
country_matches AS (
    SELECT request_id, tier, s.*
    FROM country_queries JOIN country_tiers t USING (query)
    JOIN subdivisions s ON s.country_code IS NOT DISTINCT FROM t.country_code
                       AND s.country_short_name IS NOT DISTINCT FROM t.country_short_name
                       AND s.country_full_name IS NOT DISTINCT FROM t.country_full_name
),
country_choices AS (
    SELECT request_id, country_code, country_short_name, tier,
           count(*) FILTER (entry_kind = 'specific') AS subdivisions
    FROM country_matches GROUP BY ALL
),
country_answers AS (
    SELECT request_id, requested_at, caller_id,
           CASE WHEN query = '' THEN 'blank'
                WHEN tier IS NULL AND try(regexp_matches('', query)) IS NULL THEN 'invalid_pattern'
                WHEN tier IS NULL THEN 'not_found'
                WHEN count(tier) > 1 THEN 'ambiguous'
                WHEN sum(c.subdivisions) = 0 THEN 'no_subdivisions'
                ELSE 'ok' END AS status,
           tier, count(tier) AS countries, coalesce(sum(c.subdivisions), 0)::BIGINT AS subdivisions,
           CASE WHEN count(tier) = 1 THEN min(c.country_code) END AS country_code,
           CASE WHEN count(tier) = 1 THEN min(c.country_short_name) END AS country_short_name
    FROM country_queries LEFT JOIN country_choices c USING (request_id)
    GROUP BY request_id, requested_at, caller_id, query, tier
)
