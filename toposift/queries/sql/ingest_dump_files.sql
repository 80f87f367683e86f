SELECT * EXCLUDE has_display FROM line_statuses LEFT JOIN delivered_names USING (line_id)
