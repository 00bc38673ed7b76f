WITH rewritten AS (
    SELECT *, trim(raw_text) AS text,
           CASE WHEN column_name = 'event_ts' AND text ~ '^\d{13}$' THEN epoch_ms(text::BIGINT)::VARCHAR
                WHEN column_name = 'event_ts' AND text ~ '^[\d-]{10}T[\d:.]+Z?$' THEN translate(text, 'TZ', ' ')
                WHEN column_name = 'event_date' AND text ~ '^\d{8}$' THEN concat_ws('-', text[:4], text[5:6], text[7:])
                WHEN column_name = 'event_date' AND text ~ '^\d\d/\d\d/\d{4}$' AND text > '13'
                THEN concat_ws('-', text[7:], text[4:5], text[:2])
                WHEN column_name = 'value' AND text ~ '^-?\d+,\d\d?$' THEN replace(text, ',', '.')
                WHEN column_name = 'is_mobile' AND lower(text) IN ('true', 'false') THEN text::BOOLEAN::INT::VARCHAR
                WHEN text <> raw_text THEN text
           END AS candidate
    FROM breaches
)
SELECT batch_id, line_no, column_name, reason, raw_text,
       if(CASE column_name
              WHEN 'event_ts' THEN candidate ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
                                   AND year(try_cast(candidate AS TIMESTAMP)) > 0
              WHEN 'event_date' THEN candidate ~ '^\d{4}-\d\d-\d\d$' AND year(try_cast(candidate AS DATE)) > 0
              WHEN 'value' THEN candidate ~ '^-?\d+(\.\d+)?$' AND abs(try_cast(candidate AS DECIMAL(20, 2))) < 100000000
              WHEN 'session_id' THEN candidate ~ '^-?\d+$' AND try_cast(candidate AS BIGINT) IS NOT NULL
              WHEN 'items' THEN candidate ~ '^-?\d+$' AND try_cast(candidate AS INTEGER) IS NOT NULL
              WHEN 'is_mobile' THEN candidate ~ '^-?\d+$' AND try_cast(candidate AS TINYINT) IS NOT NULL
          END, candidate, NULL) AS suggested_text,
       CASE WHEN column_name IN ('session_id', 'items', 'value', 'is_mobile')
                 AND lower(text) IN ('', 'undefined', 'null', 'nan', 'n/a') THEN 'send_null'
            WHEN suggested_text IS NOT NULL THEN 'reformat' END AS remedy,
       bool_and(remedy IS NOT NULL) OVER (PARTITION BY batch_id) AS batch_loadable
FROM rewritten
