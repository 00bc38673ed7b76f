SELECT e.id, d.id AS donor_id, d.session_id, epoch_us(d.event_ts) - epoch_us(e.event_ts) AS offset_micros
FROM web_events e
LEFT JOIN web_events d ON d.user_pseudo_id = e.user_pseudo_id AND d.session_id IS NOT NULL
    AND d.event_ts BETWEEN e.event_ts - INTERVAL 30 MINUTE AND e.event_ts + INTERVAL 30 MINUTE
WHERE e.session_id IS NULL
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY abs(offset_micros), d.event_ts, d.id) = 1
