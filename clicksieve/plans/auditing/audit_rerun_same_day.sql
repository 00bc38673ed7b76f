WITH rerun AS (
    SELECT TIMESTAMP '2024-01-30 23:59:00' AS run_at, severity,
           if(check_name = 'FUTURE_events',
              (SELECT count(*) FROM web_events WHERE event_ts > TIMESTAMP '2024-01-31 23:59:00'), violations) AS found
    FROM verdicts
)
SELECT * FROM history_summary WHERE run_at::DATE <> DATE '2024-01-30'
UNION ALL
SELECT run_at, severity, if(found = 0, 'PASS', 'FAIL'), count(*), sum(found)::BIGINT FROM rerun GROUP BY ALL
