SELECT id, run_at, check_name, violations,
       lag(violations) OVER runs AS previous_violations,
       violations - previous_violations AS violations_change,
       CASE lag(status) OVER runs || ' ' || status
           WHEN 'PASS FAIL' THEN 'BROKE' WHEN 'FAIL PASS' THEN 'RECOVERED'
           WHEN 'FAIL FAIL' THEN 'STILL_FAILING' WHEN 'PASS PASS' THEN 'STILL_PASSING' ELSE 'FIRST'
       END AS transition
FROM audit_history
WINDOW runs AS (PARTITION BY check_name ORDER BY run_at, id)
