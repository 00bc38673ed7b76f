"""Root cause analysis of bad events."""
