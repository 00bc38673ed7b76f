SELECT *, NULL::BIGINT AS export_id FROM audit_history
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM export_records ANTI JOIN audit_history USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, line_no DESC) = 1
