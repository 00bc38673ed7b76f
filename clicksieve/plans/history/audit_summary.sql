SELECT *, run_at = max(run_at) OVER () AS is_latest FROM history_summary
