"""Reading and restoring the audit history."""
