"""Data quality checks for the raw feed and the tables built from it."""
