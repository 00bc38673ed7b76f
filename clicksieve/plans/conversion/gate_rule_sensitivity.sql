WITH waivers AS (
    SELECT *, unnest(['session', 'clock', 'name', 'channel', 'url', 'purchase']) AS waived, unnest(conditions) AS met
    FROM (SELECT *, [session_ok, clock_ok, name_ok, channel_ok, url_ok, purchase_ok]::INT[] AS conditions FROM flagged)
)
SELECT channel AS source_medium, waived, count(*) FILTER (passes AND met = 0) AS regained_records,
       count(DISTINCT session_id) FILTER (passes AND is_view) AS sessions,
       count(DISTINCT session_id) FILTER (passes AND is_purchase) AS purchases,
       coalesce((20000 * purchases + sessions) // nullif(2 * sessions, 0), 0) * 0.000100 AS conversion_rate
FROM (SELECT *, list_sum(conditions) - met = 5 AS passes FROM waivers)
GROUP BY channel, waived
