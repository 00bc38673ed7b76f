WITH mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(ingested_at)), date_trunc('week', max(ingested_at)),
                                  INTERVAL 7 DAY)) + INTERVAL 7 DAY AS updated_at
    FROM web_events
),
seen AS (
    SELECT *, clean_but_for_clock AND event_ts <= updated_at + INTERVAL 1 DAY AS clean
    FROM mondays JOIN judged ON ingested_at < updated_at
)
SELECT updated_at, channel AS source_medium,
       count(DISTINCT session_id) FILTER (clean AND is_view) AS quality_sessions,
       count(DISTINCT session_id) FILTER (clean AND is_purchase) AS quality_purchases,
       count(DISTINCT session_id) FILTER (is_view) AS all_sessions,
       count(DISTINCT session_id) FILTER (is_purchase) AS all_purchases,
       count(*) FILTER (clean) AS quality_records_by_source, count(*) AS all_records_by_source,
       coalesce((20000 * quality_purchases + quality_sessions) // nullif(2 * quality_sessions, 0), 0) * 0.000100
           AS quality_conversion_rate,
       coalesce((20000 * all_purchases + all_sessions) // nullif(2 * all_sessions, 0), 0) * 0.000100
           AS all_conversion_rate
FROM seen GROUP BY updated_at, channel
