"""Machine learning on historical events."""
