SELECT id, event_date, year(event_date) AS year, quarter(event_date) AS quarter, month(event_date) AS month,
       day(event_date) AS day
FROM web_events
