"""Data quality checks, issue logs and approximate profiling for the medallion layers."""
