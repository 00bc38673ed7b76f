WITH runs(run_at, read_from, read_until) AS (
    VALUES (TIMESTAMP '2024-01-11', TIMESTAMP '-infinity', TIMESTAMP '2024-01-11'),
           (TIMESTAMP '2024-01-21', TIMESTAMP '2024-01-11', TIMESTAMP '2024-01-21'),
           (TIMESTAMP '2024-01-31', TIMESTAMP '2024-01-21', TIMESTAMP 'infinity')
),
seen AS (SELECT * FROM runs LEFT JOIN judged ON ingested_at < read_until),
counts AS (
    SELECT run_at, check_name, count(id) FILTER (ingested_at >= read_from) AS new_records,
           CASE check_name
               WHEN 'FUTURE_events' THEN count(id) FILTER (event_ts > run_at + INTERVAL 1 DAY)
               WHEN 'DUP_event_id' THEN count(event_key) - count(DISTINCT event_key)
               ELSE count(id) FILTER (list_contains(always_failed, check_name))
           END AS violations
    FROM (SELECT *, unnest((SELECT list(check_name) FROM checks)) AS check_name FROM seen)
    GROUP BY run_at, check_name
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counts
