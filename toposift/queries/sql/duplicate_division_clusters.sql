WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ufi_a, ufi_b]) AS a, unnest([ufi_b, ufi_a]) AS b FROM duplicate_pairs
),
reached AS (
    SELECT a AS ufi, b AS other FROM links
    UNION
    SELECT ufi, b FROM reached JOIN links ON other = a
)
SELECT ufi, min(other) AS cluster_ufi, count(*) AS cluster_size FROM reached GROUP BY ufi
