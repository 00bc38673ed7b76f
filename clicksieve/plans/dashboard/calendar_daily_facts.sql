WITH days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT event_date AS d FROM web_events UNION SELECT run_at::DATE FROM audit_history)
)
SELECT d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month, day(d) AS day,
       (SELECT count(*) FROM web_events WHERE event_date = d) AS records,
       count(DISTINCT run_at) AS audit_runs, count(id) AS audit_rows, count(*) FILTER (status = 'FAIL') AS failed_checks
FROM days LEFT JOIN audit_history ON run_at::DATE = d GROUP BY d
