SELECT id, source_medium,
       event_id, event_ts, event_name, session_id, page_location, transaction_id, value, currency, items
FROM flagged WHERE clean
