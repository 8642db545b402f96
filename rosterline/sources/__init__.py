"""Data sources and storage: CSV files, the raw log, Parquet tables and scratch space."""
