WITH members AS (
    SELECT id, unnest([d, m, u, d || ';' || m, d || ';' || u, m || ';' || u]) AS segment
    FROM (
        SELECT id, 'event_date=' || event_date AS d, 'is_mobile=' || is_mobile AS m,
               'user_agent=' || coalesce(user_agent, '(null)') AS u
        FROM web_events
    )
),
segments AS (
    SELECT check_name, segment, records, count(*) AS violations, (SELECT count(*) FROM web_events) AS n,
           count(*) * (SELECT count(*) FROM web_events) - records * verdicts.violations AS scaled
    FROM (SELECT *, count(*) OVER (PARTITION BY segment) AS records FROM members)
    JOIN offences USING (id) JOIN verdicts USING (check_name)
    GROUP BY check_name, segment, records, verdicts.violations
)
SELECT check_name, row_number() OVER (PARTITION BY check_name ORDER BY scaled DESC, segment) AS segment_rank,
       segment, records, violations, scaled / n AS excess
FROM segments WHERE scaled > 0 QUALIFY segment_rank <= 10
