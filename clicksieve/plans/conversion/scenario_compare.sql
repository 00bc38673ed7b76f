SELECT source_medium, quality_sessions, quality_purchases, all_sessions, all_purchases,
       quality_conversion_rate, all_conversion_rate
FROM mart
