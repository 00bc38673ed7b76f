SELECT p.id, p.session_id, arg_max(c.id, (c.event_ts, c.id)) AS checkout_id
FROM (SELECT * FROM folded WHERE name = 'purchase') p
LEFT JOIN (SELECT * FROM folded WHERE name = 'begin_checkout') c
    ON c.session_id = p.session_id AND c.event_ts BETWEEN p.event_ts - INTERVAL 60 MINUTE AND p.event_ts
   AND c.ingested_at BETWEEN p.ingested_at - INTERVAL 1 DAY AND p.ingested_at + INTERVAL 1 DAY
GROUP BY p.id, p.session_id
