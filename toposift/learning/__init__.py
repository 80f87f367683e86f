"""Models that impute missing gazetteer values from the existing data."""
