"""I/O for Parquet tables, CSV reports, SQL databases and shared working directories."""
