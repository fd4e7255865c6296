"""End-to-end jobs and report queries. Each query function takes a SparkSession
and a data directory holding the mission tables as Parquet, and returns a lazy
DataFrame."""
