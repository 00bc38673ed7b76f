-- Tables that the statements share. Each statement is run as a subquery after this WITH clause.
WITH
checks(position, check_name, severity) AS (
    VALUES (1, 'NULL_source_medium', 'MEDIUM'), (2, 'FUTURE_events', 'HIGH'),
           (3, 'INVALID_event_name', 'MEDIUM'), (4, 'DUP_event_id', 'HIGH'),
           (5, 'PURCHASE_missing_txid', 'HIGH'), (6, 'PURCHASE_bad_value', 'HIGH'),
           (7, 'INVALID_currency', 'MEDIUM'), (8, 'PURCHASE_bad_items', 'MEDIUM'),
           (9, 'NULL_page_location', 'LOW'), (10, 'MALFORMED_page_location', 'MEDIUM'),
           (11, 'NULL_session_id', 'LOW')
),

folded AS (
    SELECT *,
           strip_accents(lower(event_name)) AS name,
           strip_accents(lower(event_id)) AS event_key,
           strip_accents(lower(currency)) AS currency_key,
           strip_accents(lower(coalesce(source_medium, '(null)'))) AS channel_key,
           coalesce(regexp_matches(strip_accents(lower(page_location)), '^https?://'), false) AS url_ok
    FROM web_events
),

-- The gate's conditions and the failed checks, apart from those that need a clock or other rows.
judged AS (
    SELECT *,
           min(coalesce(source_medium, '(null)')) OVER (PARTITION BY channel_key) AS channel,
           name = 'page_view' AS is_view,
           name = 'purchase' AS is_purchase,
           session_id IS NOT NULL AS session_ok,
           name IN ('page_view', 'add_to_cart', 'begin_checkout', 'purchase') AS name_ok,
           channel_key <> '(null)' AS channel_ok,
           coalesce(currency_key IN ('brl', 'usd', 'eur'), false) AS currency_ok,
           NOT is_purchase OR coalesce(transaction_id <> '' AND value > 0 AND items > 0 AND currency_ok, false)
               AS purchase_ok,
           session_ok AND name_ok AND channel_ok AND url_ok AND purchase_ok AS clean_but_for_clock,
           [CASE WHEN source_medium IS NULL THEN 'NULL_source_medium' END,
            CASE WHEN NOT name_ok THEN 'INVALID_event_name' END,
            CASE WHEN is_purchase AND coalesce(transaction_id, '') = '' THEN 'PURCHASE_missing_txid' END,
            CASE WHEN is_purchase AND coalesce(value, 0) NOT BETWEEN 0.01 AND 1000000 THEN 'PURCHASE_bad_value' END,
            CASE WHEN NOT currency_ok THEN 'INVALID_currency' END,
            CASE WHEN is_purchase AND coalesce(items, 0) NOT BETWEEN 1 AND 1000 THEN 'PURCHASE_bad_items' END,
            CASE WHEN page_location IS NULL THEN 'NULL_page_location'
                 WHEN NOT url_ok THEN 'MALFORMED_page_location' END,
            CASE WHEN NOT session_ok THEN 'NULL_session_id' END] AS always_failed
    FROM folded
),

flagged AS (
    SELECT *,
           event_ts <= TIMESTAMP '2024-02-01' AS clock_ok,
           clean_but_for_clock AND clock_ok AS clean,
           CASE WHEN event_id IS NULL THEN id ELSE min(id) OVER (PARTITION BY event_key) END AS kept_id,
           list_distinct(always_failed || [CASE WHEN NOT clock_ok THEN 'FUTURE_events' END,
                                           CASE WHEN id > kept_id THEN 'DUP_event_id' END]) AS failed,
           len(failed) > 0 AS bad
    FROM judged
),

offences AS (SELECT *, unnest(failed) AS check_name FROM flagged),

verdicts AS (
    SELECT position, check_name, severity, 0 AS threshold_violations, count(id) AS violations,
           if(violations = 0, 'PASS', 'FAIL') AS status
    FROM checks LEFT JOIN offences USING (check_name)
    GROUP BY position, check_name, severity
),

repeated_ids AS (
    SELECT min(event_id) AS event_id, count(*) AS count
    FROM folded WHERE event_key IS NOT NULL GROUP BY event_key HAVING count(*) > 1
),

channel_counts AS (
    SELECT channel AS source_medium,
           count(DISTINCT session_id) FILTER (clean AND is_view) AS quality_sessions,
           count(DISTINCT session_id) FILTER (clean AND is_purchase) AS quality_purchases,
           count(DISTINCT session_id) FILTER (is_view) AS all_sessions,
           count(DISTINCT session_id) FILTER (is_purchase) AS all_purchases,
           count(*) FILTER (clean) AS q,
           count(*) AS a,
           greatest(sum(q) OVER (), 1) AS q_total,
           sum(a) OVER () AS a_total
    FROM flagged GROUP BY channel
),

-- (20000 * n + d) // (2 * d) is n / d in ten-thousandths, rounded half up.
mart AS (
    SELECT source_medium, quality_sessions, quality_purchases,
           coalesce((20000 * quality_purchases + quality_sessions) // nullif(2 * quality_sessions, 0), 0) * 0.000100
               AS quality_conversion_rate,
           all_sessions, all_purchases,
           coalesce((20000 * all_purchases + all_sessions) // nullif(2 * all_sessions, 0), 0) * 0.000100
               AS all_conversion_rate,
           ((2000000 * q + q_total) // (2 * q_total))::BIGINT * 0.000100 AS pct_quality_records,
           ((2000000 * a + a_total) // (2 * a_total))::BIGINT * 0.000100 AS pct_all_records,
           ((2000000 * abs(q * a_total - a * q_total) + q_total * a_total) // (2 * q_total * a_total))::BIGINT
               * sign(q * a_total - a * q_total) * 0.000100 AS pct_diff_quality_minus_all,
           q AS quality_records_by_source, a AS all_records_by_source,
           TIMESTAMP '2024-01-31' AS updated_at
    FROM channel_counts
),

history_summary AS (
    SELECT run_at, severity, status, count(*) AS checks, sum(violations)::BIGINT AS total_violations
    FROM audit_history GROUP BY ALL
),

feed_lines AS (SELECT DISTINCT * FROM event_feed),

breaches AS (
    SELECT batch_id, line_no, column_name,
           CASE WHEN raw_text IS NULL
                THEN if(column_name IN ('event_ts', 'event_date', 'user_pseudo_id', 'event_name'), 'missing', NULL)
                WHEN column_name IN ('event_ts', 'event_date', 'session_id', 'items', 'value', 'is_mobile')
                THEN if(CASE column_name
                    WHEN 'event_ts' THEN raw_text ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
                                         AND year(try_cast(raw_text AS TIMESTAMP)) > 0
                    WHEN 'event_date' THEN raw_text ~ '^\d{4}-\d\d-\d\d$' AND year(try_cast(raw_text AS DATE)) > 0
                    WHEN 'session_id' THEN raw_text ~ '^-?\d+$' AND try_cast(raw_text AS BIGINT) IS NOT NULL
                    WHEN 'items' THEN raw_text ~ '^-?\d+$' AND try_cast(raw_text AS INTEGER) IS NOT NULL
                    WHEN 'is_mobile' THEN raw_text ~ '^-?\d+$' AND try_cast(raw_text AS TINYINT) IS NOT NULL
                    ELSE raw_text ~ '^-?\d+(\.\d+)?$' AND abs(try_cast(raw_text AS DECIMAL(20, 2))) < 100000000
                    END, NULL, 'unfit')
                WHEN length(raw_text) > CASE column_name WHEN 'source_medium' THEN 128 WHEN 'page_location' THEN 512
                                             WHEN 'currency' THEN 10 WHEN 'user_agent' THEN 255 ELSE 64 END
                THEN 'too_long'
           END AS reason,
           raw_text
    FROM feed_lines
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (batch_id, line_no, received_at))))
    WHERE reason IS NOT NULL
),

sound_lines AS (
    SELECT * EXCLUDE (received_at) REPLACE (
               try_cast(event_ts AS TIMESTAMP) AS event_ts, try_cast(event_date AS DATE) AS event_date,
               try_cast(session_id AS BIGINT) AS session_id, try_cast(items AS INTEGER) AS items,
               try_cast(value AS DECIMAL(10, 2)) AS value, coalesce(try_cast(is_mobile AS TINYINT), 0) AS is_mobile),
           received_at AS ingested_at
    FROM feed_lines ANTI JOIN breaches USING (batch_id, line_no)
),

loadable_lines AS (SELECT * FROM sound_lines ANTI JOIN breaches USING (batch_id)),

loaded AS (
    SELECT (SELECT coalesce(max(id), 0) FROM web_events) + row_number() OVER (ORDER BY batch_id, line_no) AS id, *
    FROM loadable_lines
),

export_fields AS (
    SELECT export_id, line_no,
           unnest(regexp_extract(line_text, '(?s)^' || repeat('("[^"]+"|[^",]+),', 8) || '(NULL|".+")\r?$',
                                 ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9']))
    FROM audit_export_lines
),

export_records AS (
    SELECT export_id, line_no, try_cast(trim(f1, '"') AS BIGINT) AS id, try_cast(trim(f2, '"') AS TIMESTAMP) AS run_at,
           trim(f3, '"') AS check_name, trim(f4, '"') AS description, trim(f5, '"') AS severity,
           try_cast(trim(f6, '"') AS BIGINT) AS threshold_violations, try_cast(trim(f7, '"') AS BIGINT) AS violations,
           trim(f8, '"') AS status, if(f9 = 'NULL', NULL, f9[2:-2]) AS sample_json
    FROM export_fields
    WHERE (f1 || f6 || f7) ~ '^[\d"]+$' AND f2 ~ '^"?\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"?$'
      AND id >= 0 AND threshold_violations >= 0 AND violations >= 0 AND year(run_at) > 0
      AND severity IN ('LOW', 'MEDIUM', 'HIGH') AND status IN ('PASS', 'FAIL')
      AND (sample_json IS NULL OR (json_valid(sample_json) AND regexp_matches(sample_json, '^\s*\[')))
)
