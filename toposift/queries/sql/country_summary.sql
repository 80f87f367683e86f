SELECT * FROM country_totals
