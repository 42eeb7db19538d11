"""Readers for stored tables, source system extracts and workbooks."""
