"""Recurring jobs: their input tables, the order of their steps, and the data they overwrite.

Every step reads published tables and overwrites a defined scope in a single commit. Jobs are therefore
idempotent: rerunning one, whether it completed or stopped partway, produces the same tables.
"""
