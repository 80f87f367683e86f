SELECT * FROM divisions
