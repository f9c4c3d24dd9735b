"""I/O for the landing zone, Parquet tables, the warehouse and shared scratch storage."""
