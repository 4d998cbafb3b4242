"""Shared folders and the Parquet tables that jobs persist between runs."""
