SELECT min(event_id) AS event_id, count(*) AS occurrences, count(*) - 1 AS surplus,
       min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT (event_ts, event_date, user_pseudo_id, session_id, event_name, source_medium, page_location,
                       transaction_id, items, value, currency, is_mobile, user_agent)) AS variants
FROM folded WHERE event_key IS NOT NULL GROUP BY event_key HAVING count(*) > 1
