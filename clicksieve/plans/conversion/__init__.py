"""Conversion metrics per channel, for clean events and all events."""
