SELECT count(*) AS records, count(*) FILTER (bad) AS bad_records, bad_records / nullif(records, 0) AS bad_share,
       (SELECT count(DISTINCT id) FROM audit_history) AS audit_rows,
       (SELECT count(DISTINCT id) FROM audit_history) / nullif(records, 0) AS audit_row_share
FROM flagged
