SELECT * FROM country_totals WHERE rank_no <= 30
