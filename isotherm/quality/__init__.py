"""Data quality checks for missing, duplicate and invalid readings."""
