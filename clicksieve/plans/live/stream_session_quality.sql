WITH paused AS (
    SELECT *, clean_but_for_clock AND event_ts <= ingested_at + INTERVAL 1 DAY AS clean,
           ingested_at > lag(ingested_at) OVER (PARTITION BY session_id ORDER BY ingested_at) + INTERVAL 30 MINUTE AS pause
    FROM judged WHERE session_ok
)
SELECT session_id, min(ingested_at) AS opened_at, max(ingested_at) AS last_seen_at,
       count(*) AS all_records, bool_or(is_view) AS all_has_view, bool_or(is_purchase) AS all_has_purchase,
       count(*) FILTER (clean) AS quality_records, bool_or(clean AND is_view) AS quality_has_view,
       bool_or(clean AND is_purchase) AS quality_has_purchase
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY session_id ORDER BY ingested_at) AS burst FROM paused)
GROUP BY session_id, burst
