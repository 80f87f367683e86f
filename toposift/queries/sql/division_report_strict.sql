SELECT * EXCLUDE (source, profile) FROM all_masters WHERE source = 'dump' AND profile = 'strict'
