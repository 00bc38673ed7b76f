WITH counted AS (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_events) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS records, coalesce(max(n) FILTER (text IS NULL), 0) AS null_records,
       count(text) AS distinct_values, coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_records,
       if(column_type = 'VARCHAR', coalesce(max(n) FILTER (text = ''), 0), NULL) AS empty_records,
       if(column_type = 'VARCHAR', max(length(text)), NULL) AS max_length
FROM (DESCRIBE web_events) LEFT JOIN counted USING (column_name) GROUP BY column_name, column_type
