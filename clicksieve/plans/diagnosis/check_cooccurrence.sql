WITH sized AS (SELECT id, check_name, count(*) OVER (PARTITION BY check_name) AS events FROM offences)
SELECT a.check_name AS check_a, b.check_name AS check_b, a.events AS events_a, b.events AS events_b,
       count(*) AS events_both, events_both / (a.events + b.events - events_both) AS jaccard,
       events_both * (SELECT count(*) FROM web_events) / (a.events * b.events) AS lift
FROM sized a JOIN sized b ON a.id = b.id AND a.check_name < b.check_name
GROUP BY a.check_name, b.check_name, a.events, b.events
