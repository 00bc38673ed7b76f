SELECT source_medium, records, first(source_medium) OVER alike AS suggestion,
       first(records) OVER alike AS suggestion_records
FROM (
    SELECT channel_key, min(source_medium) AS source_medium, count(*) AS records
    FROM folded WHERE folded.source_medium IS NOT NULL GROUP BY channel_key
)
WINDOW alike AS (PARTITION BY regexp_replace(channel_key, '[\s_-]', '', 'g') ORDER BY records DESC, source_medium)
QUALIFY source_medium <> suggestion
