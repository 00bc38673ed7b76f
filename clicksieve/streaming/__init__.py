"""Structured Streaming jobs; each resumes from its checkpoint without losing or duplicating rows."""
