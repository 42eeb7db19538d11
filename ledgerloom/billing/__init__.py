"""Business unit classification of invoice lines, the revenue mart, and data quality checks for both."""
