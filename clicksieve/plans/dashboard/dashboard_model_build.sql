SELECT event_date, channel AS source_medium,
       year(event_date) AS year, quarter(event_date) AS quarter, month(event_date) AS month,
       count(*) AS records, count(*) FILTER (bad) AS bad_records, sum(len(failed))::BIGINT AS violations,
       (SELECT count(*) FROM audit_history WHERE run_at::DATE = event_date) AS audit_rows
FROM flagged GROUP BY event_date, channel
