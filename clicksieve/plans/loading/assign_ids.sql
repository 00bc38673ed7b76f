SELECT id, ingested_at, row_number() OVER (ORDER BY ingested_at, id) AS arrival_no FROM web_events
