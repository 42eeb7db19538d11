"""Sales reports on the revenue mart."""
