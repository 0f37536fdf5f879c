"""Data quality checks for invalid, missing, duplicate or inconsistent records in landed and stored data."""
