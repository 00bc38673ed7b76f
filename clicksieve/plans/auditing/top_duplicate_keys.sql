SELECT * FROM repeated_ids ORDER BY count DESC, event_id LIMIT 5
