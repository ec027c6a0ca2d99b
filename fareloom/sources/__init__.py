"""I/O for tables, CSV files, small documents and scratch storage."""
