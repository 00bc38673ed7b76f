SELECT count(DISTINCT id) AS records FROM web_events
