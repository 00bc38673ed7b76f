"""Batch jobs that take table paths and an as-of timestamp, and write output tables."""
