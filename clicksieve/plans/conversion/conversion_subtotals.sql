SELECT grouping(channel, kind, month) AS rolled_up, coalesce(channel, '(all)') AS source_medium,
       coalesce(kind, '(all)') AS device, coalesce(month, '(all)') AS event_month,
       count(*) FILTER (clean) AS quality_records,
       count(DISTINCT visit) FILTER (clean AND is_view) AS quality_sessions,
       count(DISTINCT visit) FILTER (clean AND is_purchase) AS quality_purchases,
       count(*) AS all_records,
       count(DISTINCT visit) FILTER (is_view) AS all_sessions,
       count(DISTINCT visit) FILTER (is_purchase) AS all_purchases
FROM (
    SELECT *, session_id || ' ' || channel AS visit, if(is_mobile = 0, 'desktop', 'mobile') AS kind,
           strftime(event_date, '%Y-%m') AS month
    FROM flagged
)
GROUP BY CUBE (channel, kind, month) HAVING count(*) > 0
