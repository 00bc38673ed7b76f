WITH steps AS (
    SELECT channel, session_id, name, row_number() OVER (ORDER BY event_ts, id) AS n,
           unnest(if(clean, ['quality', 'all'], ['all'])) AS scenario
    FROM flagged WHERE session_ok
),
visits AS (
    SELECT channel, scenario, string_agg(name, ' ' ORDER BY n) AS trail
    FROM steps WHERE name IN ('page_view', 'add_to_cart', 'begin_checkout', 'purchase')
    GROUP BY channel, scenario, session_id
)
SELECT channel AS source_medium, scenario,
       count(*) FILTER (regexp_matches(trail, 'view')) AS viewed,
       count(*) FILTER (regexp_matches(trail, 'view.*cart')) AS carted,
       count(*) FILTER (regexp_matches(trail, 'view.*cart.*checkout')) AS checked_out,
       count(*) FILTER (regexp_matches(trail, 'view.*cart.*checkout.*purchase')) AS purchased
FROM (SELECT DISTINCT channel, unnest(['quality', 'all']) AS scenario FROM judged)
LEFT JOIN visits USING (channel, scenario) GROUP BY ALL
