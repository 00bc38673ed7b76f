SELECT source_medium, quality_records_by_source AS quality_records, all_records_by_source AS all_records,
       pct_quality_records, pct_all_records, pct_diff_quality_minus_all
FROM mart
