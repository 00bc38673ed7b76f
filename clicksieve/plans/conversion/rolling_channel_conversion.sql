SELECT d.channel AS source_medium, d.event_date,
       count(DISTINCT session_id) FILTER (clean AND is_view) AS quality_sessions,
       count(DISTINCT session_id) FILTER (clean AND is_purchase) AS quality_purchases,
       count(DISTINCT session_id) FILTER (is_view) AS all_sessions,
       count(DISTINCT session_id) FILTER (is_purchase) AS all_purchases,
       coalesce((20000 * quality_purchases + quality_sessions) // nullif(2 * quality_sessions, 0), 0) * 0.000100
           AS quality_conversion_rate,
       coalesce((20000 * all_purchases + all_sessions) // nullif(2 * all_sessions, 0), 0) * 0.000100
           AS all_conversion_rate
FROM (SELECT DISTINCT channel, event_date FROM flagged) d
JOIN flagged e ON e.channel = d.channel AND e.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.channel, d.event_date
