SELECT event_date, channel AS source_medium,
       count(*) FILTER (on_time) AS published_records,
       count(DISTINCT session_id) FILTER (on_time AND is_view) AS published_sessions,
       count(DISTINCT session_id) FILTER (on_time AND is_purchase) AS published_purchases,
       count(*) AS restated_records,
       count(DISTINCT session_id) FILTER (is_view) AS restated_sessions,
       count(DISTINCT session_id) FILTER (is_purchase) AS restated_purchases
FROM (SELECT *, ingested_at < event_date + INTERVAL 48 HOUR AS on_time FROM judged)
GROUP BY event_date, channel HAVING NOT bool_and(on_time)
