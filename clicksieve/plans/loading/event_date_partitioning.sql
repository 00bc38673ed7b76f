SELECT event_date, count(*) AS records, min(id) AS min_id, max(id) AS max_id, min(event_ts) AS min_event_ts,
       max(event_ts) AS max_event_ts, count(*) FILTER (event_ts::DATE <> event_date) AS misdated
FROM web_events GROUP BY event_date
