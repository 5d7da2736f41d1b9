"""Table storage backed by Parquet directories and the session catalog."""
