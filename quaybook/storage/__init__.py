"""Output storage: Parquet folders written by Spark, each published with a single atomic rename."""
