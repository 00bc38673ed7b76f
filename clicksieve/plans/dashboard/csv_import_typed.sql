SELECT * REPLACE (nullif(check_name, 'NULL') AS check_name, nullif(description, 'NULL') AS description)
FROM audit_history
