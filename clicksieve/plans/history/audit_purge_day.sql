SELECT * FROM audit_history WHERE run_at::DATE <> DATE '2024-01-30'
