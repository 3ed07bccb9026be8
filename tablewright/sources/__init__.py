"""Data sources: Parquet tables, batched feeds and CSV files."""
