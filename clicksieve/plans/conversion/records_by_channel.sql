SELECT source_medium, q AS quality_records, a AS all_records FROM channel_counts
