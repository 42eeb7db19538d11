"""Reusable DataFrame operations shared across jobs."""
