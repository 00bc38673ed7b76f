SELECT e.id,
       coalesce(arg_max(d.id, (d.event_ts, d.id)) FILTER ((d.event_ts, d.id) < (e.event_ts, e.id)),
                arg_min(d.id, (d.event_ts, d.id))) AS donor_id,
       coalesce(arg_max(d.source_medium, (d.event_ts, d.id)) FILTER ((d.event_ts, d.id) < (e.event_ts, e.id)),
                arg_min(d.source_medium, (d.event_ts, d.id))) AS source_medium
FROM web_events e LEFT JOIN web_events d ON d.session_id = e.session_id AND d.source_medium IS NOT NULL
WHERE e.source_medium IS NULL GROUP BY e.id
