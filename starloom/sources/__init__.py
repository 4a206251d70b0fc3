"""Data I/O: feed schemas, CSV files, versioned Parquet tables and the session catalog."""
