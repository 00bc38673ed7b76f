WITH samples AS (
    SELECT id AS audit_id, run_at, check_name, unnest(json_extract(sample_json, '$[*]')) AS object FROM audit_history
),
pointers AS (
    SELECT audit_id, run_at, check_name, try_cast(object ->> 'id' AS BIGINT) AS id
    FROM samples WHERE check_name <> 'DUP_event_id' AND json_type(object, '$.id') IN ('BIGINT', 'UBIGINT')
    UNION ALL
    SELECT audit_id, run_at, check_name, id
    FROM samples JOIN folded ON event_key = strip_accents(lower(object ->> 'event_id'))
    WHERE check_name = 'DUP_event_id' AND json_type(object, '$.event_id') = 'VARCHAR'
)
SELECT *
FROM (
    SELECT check_name, count(DISTINCT audit_id) AS times_sampled, min(run_at) AS first_run_at,
           max(run_at) AS last_run_at, id
    FROM pointers GROUP BY check_name, id
)
JOIN web_events USING (id)
