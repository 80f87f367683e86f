SELECT * FROM merged_names
