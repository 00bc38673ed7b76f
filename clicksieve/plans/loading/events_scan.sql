SELECT * FROM web_events
