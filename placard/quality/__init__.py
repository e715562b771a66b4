"""Data quality checks for the loaded inspection table."""
