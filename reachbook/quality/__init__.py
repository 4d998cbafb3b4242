"""Data quality checks that return their findings as DataFrames."""
