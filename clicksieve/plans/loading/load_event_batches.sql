SELECT * EXCLUDE (batch_id, line_no) FROM loaded
