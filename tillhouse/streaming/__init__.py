"""Streaming jobs that land the change feed and sync it to the warehouse."""
