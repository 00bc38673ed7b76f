SELECT source_medium, quality_sessions, quality_purchases, all_sessions, all_purchases,
       quality_records_by_source, all_records_by_source, quality_conversion_rate, all_conversion_rate
FROM mart
