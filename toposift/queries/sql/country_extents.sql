WITH arcs AS (
    SELECT cc_ft, west, coalesce(lag(west) OVER eastward, max(west) OVER country) AS east,
           CASE WHEN east >= west THEN east - west ELSE east - west + 360 END AS width
    FROM (SELECT DISTINCT cc_ft, CASE longitude WHEN 180 THEN -180 ELSE longitude END AS west
          FROM placed)
    WINDOW country AS (PARTITION BY cc_ft), eastward AS (PARTITION BY cc_ft ORDER BY west)
),
shortest AS (SELECT * FROM arcs QUALIFY width <= min(width) OVER (PARTITION BY cc_ft) + 1e-9)
SELECT *
FROM (SELECT cc_ft, count(*) AS divisions, min(latitude) AS south, max(latitude) AS north
      FROM placed GROUP BY cc_ft)
JOIN (SELECT cc_ft, min(west) AS west, arg_min(east, west) AS east FROM shortest GROUP BY cc_ft)
    USING (cc_ft)
