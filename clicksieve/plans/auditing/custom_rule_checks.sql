WITH cells AS (
    SELECT row_id, name, column_name, text, strip_accents(lower(text)) AS plain
    FROM (SELECT id AS row_id, strip_accents(lower(event_name)) AS name, COLUMNS(*)::VARCHAR FROM web_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, name))))
),
rules AS (
    SELECT r.*, list_transform(list_distinct(coalesce(accepted, [])), lambda a: strip_accents(lower(a))) AS entries,
           coalesce(CASE WHEN kind IN ('not_null', 'unique') THEN column_type IS NOT NULL
                         WHEN kind IN ('not_blank', 'allowed', 'prefix') THEN column_type = 'VARCHAR'
                         WHEN kind = 'range' THEN regexp_matches(column_type, 'INT|DECIMAL')
                         WHEN kind = 'not_future' THEN column_type = 'TIMESTAMP' END, false) AS runnable
    FROM check_rules r LEFT JOIN (DESCRIBE web_events) USING (column_name)
),
tests AS (
    SELECT rule_id, row_id,
           CASE kind
               WHEN 'not_null' THEN text IS NULL
               WHEN 'not_blank' THEN coalesce(text, '') = ''
               WHEN 'allowed' THEN text IS NULL OR NOT list_contains(entries, plain)
               WHEN 'prefix' THEN text IS NOT NULL AND len(list_filter(entries, lambda a: starts_with(plain, a))) = 0
               WHEN 'range' THEN text IS NULL OR try_cast(text AS DECIMAL(30, 2)) NOT BETWEEN min_value AND max_value
               WHEN 'not_future' THEN epoch_us(try_cast(text AS TIMESTAMP)) - epoch_us(TIMESTAMP '2024-01-31')
                                      > coalesce(max_value, 24)::DECIMAL(30, 2) * 3600000000
               ELSE text IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY rule_id, plain)
           END AS offends
    FROM rules JOIN cells USING (column_name)
    WHERE runnable AND (scope_event IS NULL OR name = strip_accents(lower(scope_event)))
)
SELECT rule_id, check_name, severity,
       if(runnable, count(row_id), NULL) AS tested,
       if(runnable, count(*) FILTER (offends), NULL) AS violations,
       CASE WHEN NOT runnable THEN 'ERROR' WHEN violations <= threshold_violations THEN 'PASS' ELSE 'FAIL' END
           AS status,
       array_to_string(max(row_id, 5) FILTER (offends), ',') AS sample_ids
FROM rules LEFT JOIN tests USING (rule_id)
GROUP BY rule_id, check_name, severity, threshold_violations, runnable
