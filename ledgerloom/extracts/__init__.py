"""Ingestion and data quality checks for source system extracts."""
