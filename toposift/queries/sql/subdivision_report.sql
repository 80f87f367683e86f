SELECT * FROM subdivisions
