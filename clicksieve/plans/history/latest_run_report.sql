SELECT row_number() OVER (ORDER BY run_at DESC, list_position(['HIGH', 'MEDIUM', 'LOW'], severity), violations DESC, id)
           AS report_rank,
       *
FROM audit_history QUALIFY run_at = max(run_at) OVER ()
