"""Sinks that write results to Parquet tables, delimited files and database tables."""
