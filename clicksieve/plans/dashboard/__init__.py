"""Dashboard exports, data model and metrics."""
