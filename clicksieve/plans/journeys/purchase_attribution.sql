SELECT p.id, p.source_medium AS recorded_channel, count(t.id) AS touches,
       arg_min(t.source_medium, (t.event_ts, t.id)) AS first_touch_channel,
       arg_max(t.source_medium, (t.event_ts, t.id)) AS last_touch_channel
FROM (SELECT * FROM flagged WHERE clean AND is_purchase) p
LEFT JOIN (SELECT * FROM flagged WHERE clean AND is_view) t
    ON t.user_pseudo_id = p.user_pseudo_id AND t.event_ts BETWEEN p.event_ts - INTERVAL 30 DAY AND p.event_ts
GROUP BY p.id, p.source_medium
