WITH used AS (
    SELECT *, strip_accents(lower(event_id)) AS event_key
    FROM loadable_lines
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_key ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT batch_id, line_no,
       CASE WHEN s.id IS NULL THEN 'INSERTED'
            WHEN (u.event_ts, u.event_date, u.user_pseudo_id, u.session_id, u.event_name, u.source_medium,
                  u.page_location, u.transaction_id, u.items, u.value, u.currency, u.is_mobile, u.user_agent)
                 IS NOT DISTINCT FROM
                 (s.event_ts, s.event_date, s.user_pseudo_id, s.session_id, s.event_name, s.source_medium,
                  s.page_location, s.transaction_id, s.items, s.value, s.currency, s.is_mobile, s.user_agent)
            THEN 'UNCHANGED' ELSE 'UPDATED' END AS action,
       coalesce(s.id, (SELECT coalesce(max(id), 0) FROM web_events)
                      + row_number() OVER (PARTITION BY s.id IS NULL ORDER BY batch_id, line_no)) AS id,
       coalesce(s.event_id, u.event_id) AS event_id,
       u.* EXCLUDE (batch_id, line_no, event_id, ingested_at, event_key),
       coalesce(s.ingested_at, u.ingested_at) AS ingested_at
FROM used u LEFT JOIN flagged s ON s.event_key = u.event_key AND s.id = s.kept_id
