SELECT date_trunc('hour', ingested_at) AS hour_start, check_name, count(*) AS records,
       count(*) FILTER (if(check_name = 'FUTURE_events', event_ts > ingested_at + INTERVAL 1 DAY,
                           list_contains(always_failed, check_name))) AS violations,
       if(violations = 0, 'PASS', 'FAIL') AS status
FROM (SELECT *, unnest((SELECT list(check_name) FROM checks)) AS check_name FROM judged)
WHERE check_name <> 'DUP_event_id' GROUP BY hour_start, check_name
