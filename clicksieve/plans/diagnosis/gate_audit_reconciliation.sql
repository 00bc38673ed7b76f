SELECT channel AS source_medium,
       count(*) FILTER (clean AND NOT bad) AS kept_sound, count(*) FILTER (clean AND bad) AS kept_bad,
       count(*) FILTER (NOT clean AND NOT bad) AS dropped_sound, count(*) FILTER (NOT clean AND bad) AS dropped_bad
FROM flagged GROUP BY channel
