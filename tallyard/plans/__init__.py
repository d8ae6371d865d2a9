"""Batch jobs grouped by domain. Each job takes a SparkSession and the input data directory and returns a DataFrame."""
