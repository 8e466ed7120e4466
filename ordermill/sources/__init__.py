"""I/O for Parquet tables, CSV files, message feeds, versioned tables and shared scratch space."""
