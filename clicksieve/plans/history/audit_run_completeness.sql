WITH marked AS (
    SELECT *, lag(id) OVER ids IS NULL OR abs(epoch(run_at - lag(run_at) OVER ids)) > 60
              OR position <= lag(position) OVER ids AS opens
    FROM audit_history LEFT JOIN (SELECT position, check_name FROM checks) USING (check_name)
    WINDOW ids AS (ORDER BY id)
),
runs AS (
    SELECT min(id) AS first_id, min(run_at) AS started_at, max(run_at) AS finished_at, count(*) AS checks,
           count(*) FILTER (status = 'FAIL') AS failed_checks, sum(violations)::BIGINT AS total_violations,
           list(check_name) AS names
    FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY id) AS run FROM marked) GROUP BY run
)
SELECT * EXCLUDE (names),
       (SELECT string_agg(check_name, ',' ORDER BY position) FROM checks WHERE NOT list_contains(names, check_name))
           AS missing_checks
FROM runs
