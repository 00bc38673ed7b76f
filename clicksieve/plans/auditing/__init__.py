"""Data quality checks on events."""
