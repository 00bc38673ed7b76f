SELECT * REPLACE (
    nullif(event_id, 'NULL') AS event_id, nullif(user_pseudo_id, 'NULL') AS user_pseudo_id,
    nullif(event_name, 'NULL') AS event_name, nullif(source_medium, 'NULL') AS source_medium,
    nullif(page_location, 'NULL') AS page_location, nullif(transaction_id, 'NULL') AS transaction_id,
    nullif(currency, 'NULL') AS currency, nullif(user_agent, 'NULL') AS user_agent)
FROM web_events
