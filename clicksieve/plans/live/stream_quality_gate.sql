SELECT id, if(unmet = '', 'clean', 'quarantine') AS route, nullif(unmet, '') AS failed_conditions
FROM (
    SELECT id, concat_ws(',', if(session_ok, NULL, 'session'), if(event_ts <= ingested_at + INTERVAL 1 DAY, NULL, 'clock'),
                         if(name_ok, NULL, 'name'), if(channel_ok, NULL, 'channel'), if(url_ok, NULL, 'url'),
                         if(purchase_ok, NULL, 'purchase')) AS unmet
    FROM judged
)
