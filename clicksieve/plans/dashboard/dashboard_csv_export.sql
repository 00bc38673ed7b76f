WITH exported AS (
    SELECT * FROM (SELECT 'audit' AS dataset, id::VARCHAR AS row_key, COLUMNS(*)::VARCHAR FROM audit_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_key))))
    UNION ALL
    SELECT * FROM (
        SELECT 'summary' AS dataset, concat_ws('|', run_at, severity, status) AS row_key, COLUMNS(*)::VARCHAR
        FROM history_summary
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_key))))
    UNION ALL
    SELECT * FROM (
        SELECT 'mart' AS dataset, source_medium AS row_key, COLUMNS('source|sessions|purchases|updated')::VARCHAR,
               COLUMNS('rate|pct')::DECIMAL(18, 6)::VARCHAR
        FROM mart
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_key))))
)
SELECT dataset, row_key, column_name, coalesce(cell, 'NULL') AS cell_text FROM exported
