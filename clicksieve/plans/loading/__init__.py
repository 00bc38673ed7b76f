"""Queries that load events into the event table."""
