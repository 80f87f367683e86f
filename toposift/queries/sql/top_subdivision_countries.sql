SELECT * FROM subdivision_totals WHERE rank_no <= 20
