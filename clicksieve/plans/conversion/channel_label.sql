SELECT id, ifnull(source_medium, '(null)') AS source_medium_label,
       event_id, event_ts, event_name, session_id, page_location, transaction_id, value, currency, items
FROM web_events
