"""Data sources: Parquet tables with explicit schemas, and folders with one file per document."""
