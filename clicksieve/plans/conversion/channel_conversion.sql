SELECT source_medium, all_records_by_source AS records, all_sessions AS sessions, all_purchases AS purchases,
       all_conversion_rate AS conversion_rate
FROM mart
