SELECT session_id, count(*) AS records, count(DISTINCT channel) AS channels, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT channel) FILTER (is_view OR is_purchase) - count(DISTINCT channel) FILTER (is_view)
           AS viewless_channels,
       min(event_ts) AS started_at, max(event_ts) AS ended_at
FROM judged WHERE session_ok GROUP BY session_id HAVING channels > 1 OR visitors > 1 OR viewless_channels > 0
