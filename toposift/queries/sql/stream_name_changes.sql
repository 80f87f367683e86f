SELECT uni, change_id, changed_at, op = 'delete' AS is_deleted, ufi, full_name, nt, name_rank
FROM latest_changes
