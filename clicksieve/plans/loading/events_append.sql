SELECT * REPLACE (row_number() OVER (ORDER BY ingested_at, id) AS id) FROM web_events
