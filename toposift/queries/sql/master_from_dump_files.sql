SELECT * EXCLUDE (source, profile) FROM all_masters
WHERE source = 'delivered' AND profile = 'lenient'
