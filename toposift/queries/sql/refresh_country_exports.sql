SELECT export_name,
       CASE WHEN sum(old_copies) = 0 THEN 'created' WHEN sum(new_copies) = 0 THEN 'removed'
            WHEN bool_and(old_copies = new_copies) THEN 'kept' ELSE 'rewritten' END AS outcome,
       sum(old_copies)::BIGINT AS rows_before, sum(new_copies)::BIGINT AS rows_after
FROM (SELECT * EXCLUDE source, count(*) FILTER (source = 'dump') AS old_copies,
             count(*) FILTER (source = 'merged') AS new_copies
      FROM all_masters JOIN export_names USING (country_name)
      WHERE source IN ('dump', 'merged') AND profile = 'lenient' GROUP BY ALL)
GROUP BY export_name
