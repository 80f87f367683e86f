SELECT * EXCLUDE (source, profile) FROM all_masters WHERE source = 'merged' AND profile = 'lenient'
