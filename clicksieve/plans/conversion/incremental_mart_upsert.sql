SELECT source_medium, quality_sessions, quality_purchases, all_sessions, all_purchases,
       quality_records_by_source, all_records_by_source, quality_conversion_rate, all_conversion_rate,
       CASE WHEN latest < TIMESTAMP '2024-01-11' THEN TIMESTAMP '2024-01-11'
            WHEN latest < TIMESTAMP '2024-01-21' THEN TIMESTAMP '2024-01-21'
            ELSE TIMESTAMP '2024-01-31' END AS updated_at
FROM mart JOIN (SELECT channel, max(ingested_at) AS latest FROM judged GROUP BY channel) ON channel = source_medium
