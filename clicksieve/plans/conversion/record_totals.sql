SELECT count(*) FILTER (clean) AS quality_records, count(*) AS all_records FROM flagged
