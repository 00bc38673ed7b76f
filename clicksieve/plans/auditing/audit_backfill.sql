WITH runs AS (
    SELECT unnest(generate_series(min(ingested_at)::DATE + 1, max(ingested_at)::DATE + 1, INTERVAL 1 DAY)) AS run_at
    FROM web_events
),
seen AS (SELECT * FROM runs LEFT JOIN judged ON ingested_at < run_at),
counts AS (
    SELECT run_at, check_name, count(id) AS records,
           CASE check_name
               WHEN 'FUTURE_events' THEN count(id) FILTER (event_ts > run_at + INTERVAL 1 DAY)
               WHEN 'DUP_event_id' THEN count(event_key) - count(DISTINCT event_key)
               ELSE count(id) FILTER (list_contains(always_failed, check_name))
           END AS violations
    FROM (SELECT *, unnest((SELECT list(check_name) FROM checks)) AS check_name FROM seen)
    GROUP BY run_at, check_name
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counts
