"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame."""
