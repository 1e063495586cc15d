"""Readers for CSV files, Parquet datasets and the message feed."""
