SELECT * FROM subdivision_totals
