"""Table schemas, CSV and Parquet I/O, and tables that support upserts."""
