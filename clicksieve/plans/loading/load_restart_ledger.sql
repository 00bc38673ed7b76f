SELECT batch_id, delivered_rows, batch_lines, first_bad_line,
       if(first_bad_line IS NULL, 'COMMITTED', 'ROLLED_BACK') AS status,
       coalesce(loaded_rows, 0) AS loaded_rows, first_id, last_id
FROM (SELECT batch_id, count(*) AS delivered_rows, count(DISTINCT line_no) AS batch_lines FROM event_feed GROUP BY ALL)
LEFT JOIN (SELECT batch_id, min(line_no) AS first_bad_line FROM breaches GROUP BY ALL) USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS loaded_rows, min(id) AS first_id, max(id) AS last_id FROM loaded GROUP BY ALL)
    USING (batch_id)
