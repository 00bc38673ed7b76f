SELECT id, event_id, event_name, ingested_at
FROM folded
QUALIFY event_id IS NULL
     OR coalesce(ingested_at > lag(ingested_at) OVER (PARTITION BY event_key ORDER BY ingested_at, id) + INTERVAL 1 DAY,
                 true)
