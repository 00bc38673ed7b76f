WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM web_events
)
SELECT event_date, count(id) AS records, count(*) FILTER (bad) AS bad_records,
       bad_records / nullif(records, 0) AS bad_share
FROM days LEFT JOIN flagged USING (event_date) GROUP BY event_date
