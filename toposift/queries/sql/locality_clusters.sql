WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT a.ufi, b.ufi AS other, round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2)))) AS distance_m
    FROM placed_localities a
    JOIN placed_localities b ON b.phi BETWEEN a.phi - 0.0004 AND a.phi + 0.0004
    WHERE a.ufi <> b.ufi AND distance_m <= 2000
),
cores AS MATERIALIZED (SELECT ufi FROM neighbours GROUP BY ufi HAVING count(*) >= 3),
reached AS (
    SELECT ufi AS seed, ufi FROM cores
    UNION
    SELECT seed, other FROM reached JOIN neighbours USING (ufi)
    WHERE other > seed AND other IN (SELECT ufi FROM cores)
),
core_clusters AS (SELECT ufi, min(seed) AS cluster_ufi FROM reached GROUP BY ufi),
members AS (
    SELECT ufi, 'core' AS kind, cluster_ufi FROM core_clusters
    UNION ALL
    SELECT n.ufi, 'edge', first(cluster_ufi ORDER BY distance_m, other)
    FROM neighbours n JOIN core_clusters c ON c.ufi = other
    WHERE n.ufi NOT IN (SELECT ufi FROM cores) GROUP BY n.ufi
)
SELECT ufi, coalesce(kind, 'isolated') AS member_kind, cluster_ufi,
       nullif(count(kind) OVER (PARTITION BY cluster_ufi), 0) AS cluster_size
FROM placed_localities LEFT JOIN members USING (ufi)
