"""Built-in queries. Each takes a SparkSession and a folder of raw Parquet tables."""
