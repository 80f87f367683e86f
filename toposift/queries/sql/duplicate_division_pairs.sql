SELECT * FROM duplicate_pairs
