SELECT * FROM history_summary QUALIFY run_at = max(run_at) OVER ()
