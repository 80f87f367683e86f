SELECT export_name, master.* FROM master JOIN export_names USING (country_name)
