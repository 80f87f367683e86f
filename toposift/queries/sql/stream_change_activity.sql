SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day,
       CASE WHEN change_id IN (SELECT change_id FROM valid_changes) THEN op ELSE 'invalid' END
           AS change_kind,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (epoch_us(published_at) - epoch_us(changed_at) > 86400e6)
           AS late_changes,
       max(published_at) AS last_published_at
FROM name_changes GROUP BY 1, 2
