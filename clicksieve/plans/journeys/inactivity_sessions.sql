WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS pause
    FROM judged
)
SELECT user_pseudo_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS records,
       count(DISTINCT session_id) AS recorded_sessions, count(*) FILTER (NOT session_ok) AS records_without_session,
       bool_or(is_view) AS has_view, bool_or(is_purchase) AS has_purchase
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts) AS visit FROM paused)
GROUP BY user_pseudo_id, visit
