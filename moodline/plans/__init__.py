"""Batch jobs. Each takes a SparkSession and an archive directory and returns its result."""
