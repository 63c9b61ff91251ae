"""Data quality for the order system: validation, integrity checks, profiling and cleanup."""
