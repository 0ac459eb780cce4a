"""Warehouse ingestion and export: landing zone checks and table transfers to and from external systems."""
