"""Data sources and sinks: table schemas, Parquet, CSV, JDBC and scratch storage."""
