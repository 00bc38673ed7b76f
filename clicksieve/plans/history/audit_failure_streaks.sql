WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'PASS') OVER (
                  PARTITION BY check_name ORDER BY run_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
    FROM audit_history
)
SELECT check_name, first(id ORDER BY run_at, id) AS first_id, min(run_at) AS started_at,
       max(run_at) FILTER (status = 'FAIL') AS last_failed_at, count(*) FILTER (status = 'FAIL') AS failed_runs,
       max(violations) FILTER (status = 'FAIL') AS peak_violations,
       max(run_at) FILTER (status = 'PASS') AS recovered_at,
       date_diff('second', started_at, recovered_at) AS seconds_to_recover
FROM numbered GROUP BY check_name, streak HAVING failed_runs > 0
