SELECT channel AS source_medium, session_id,
       count(*) AS all_records, bool_or(is_view) AS all_has_view, bool_or(is_purchase) AS all_has_purchase,
       count(*) FILTER (clean) AS quality_records, bool_or(clean AND is_view) AS quality_has_view,
       bool_or(clean AND is_purchase) AS quality_has_purchase
FROM flagged WHERE session_ok GROUP BY ALL
