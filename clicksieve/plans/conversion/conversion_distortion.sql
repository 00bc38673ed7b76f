WITH visits AS (
    SELECT channel AS source_medium, bool_or(is_view)::INT AS viewed, bool_or(is_purchase)::INT AS bought
    FROM judged WHERE session_ok GROUP BY channel, session_id
),
rates AS (
    SELECT source_medium, all_sessions, quality_purchases / nullif(quality_sessions, 0) AS quality_rate,
           all_purchases / nullif(all_sessions, 0) AS all_rate, quality_rate - all_rate AS shift
    FROM channel_counts
)
SELECT rates.*, 1.96 * sqrt(sum((bought - all_rate * viewed) ** 2)) / all_sessions AS margin,
       coalesce(abs(shift) > margin, false) AS is_material
FROM rates LEFT JOIN visits USING (source_medium)
GROUP BY rates.source_medium, all_sessions, quality_rate, all_rate, shift
