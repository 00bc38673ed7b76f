WITH seen AS (
    SELECT scenario, user_pseudo_id, is_purchase, date_trunc('week', event_ts)::DATE AS week,
           first(channel) OVER visitor AS cohort_channel,
           date_trunc('week', first(event_ts) OVER visitor)::DATE AS cohort_week
    FROM (SELECT 'all' AS scenario, * FROM flagged UNION ALL SELECT 'quality', * FROM flagged WHERE clean)
    WINDOW visitor AS (PARTITION BY scenario, user_pseudo_id ORDER BY event_ts, id)
),
weeks AS (SELECT DISTINCT scenario, cohort_channel, cohort_week, week AS shown_week FROM seen)
SELECT scenario, cohort_channel AS source_medium, cohort_week, ((shown_week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_pseudo_id) AS cohort_visitors,
       count(DISTINCT user_pseudo_id) FILTER (week = shown_week) AS active_visitors,
       count(DISTINCT user_pseudo_id) FILTER (week = shown_week AND is_purchase) AS buyers,
       count(DISTINCT user_pseudo_id) FILTER (week <= shown_week AND is_purchase) AS converted_visitors
FROM weeks JOIN seen USING (scenario, cohort_channel, cohort_week)
GROUP BY scenario, cohort_channel, cohort_week, shown_week
