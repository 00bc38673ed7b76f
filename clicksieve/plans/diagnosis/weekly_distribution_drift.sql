WITH counted AS (
    SELECT column_name, week, text, count(*) AS n
    FROM (SELECT *, date_trunc('week', ingested_at)::DATE AS week FROM web_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (event_name, source_medium, currency, page_location, user_agent))
    GROUP BY ALL
),
paired AS (
    SELECT coalesce(a.column_name, b.column_name) AS name, coalesce(a.week, b.week + 7) AS week_start,
           coalesce(a.n, 0) AS this_week, coalesce(b.n, 0) AS last_week,
           sum(this_week) OVER (PARTITION BY name, week_start)::BIGINT AS records,
           sum(last_week) OVER (PARTITION BY name, week_start)::BIGINT AS previous_records
    FROM counted a FULL JOIN counted b
        ON a.column_name = b.column_name AND a.week = b.week + 7 AND a.text IS NOT DISTINCT FROM b.text
)
SELECT name AS column_name, week_start, records, previous_records,
       count(*) FILTER (last_week = 0) AS new_values, count(*) FILTER (this_week = 0) AS lost_values,
       sum(abs(this_week / records - last_week / previous_records)) / 2 AS drift
FROM paired WHERE records > 0 AND previous_records > 0 GROUP BY ALL
