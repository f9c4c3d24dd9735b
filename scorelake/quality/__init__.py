"""Data quality reports: constraint checks, document profiling and score discrepancies."""
