SELECT check_name,
       row_number() OVER (PARTITION BY check_name
                          ORDER BY if(check_name = 'FUTURE_events', o.event_ts, NULL) DESC, id DESC) AS sample_rank,
       id,
       if(check_name IN ('NULL_source_medium', 'FUTURE_events', 'PURCHASE_missing_txid'), event_id, NULL) AS event_id,
       if(check_name IN ('NULL_source_medium', 'INVALID_event_name', 'NULL_session_id'), event_name, NULL)
           AS event_name,
       if(check_name = 'FUTURE_events', event_ts, NULL) AS event_ts,
       if(check_name = 'PURCHASE_bad_value', value, NULL) AS value,
       if(check_name = 'INVALID_currency', currency, NULL) AS currency,
       if(check_name = 'PURCHASE_bad_items', items, NULL) AS items,
       if(check_name = 'MALFORMED_page_location', page_location, NULL) AS page_location,
       NULL::BIGINT AS count
FROM offences o WHERE check_name <> 'DUP_event_id' QUALIFY sample_rank <= 5
UNION ALL BY NAME
SELECT 'DUP_event_id' AS check_name, row_number() OVER (ORDER BY count DESC, event_id) AS sample_rank, *
FROM repeated_ids QUALIFY sample_rank <= 5
