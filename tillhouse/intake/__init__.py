"""Ingestion of new orders, order lines and returns from CSV uploads and staff-entered forms."""
