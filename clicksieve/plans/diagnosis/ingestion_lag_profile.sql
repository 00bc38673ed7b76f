SELECT ingested_at::DATE AS ingest_date, count(*) AS records, count(*) FILTER (micros < 0) AS early_records,
       count(*) FILTER (micros < -86400000000) AS future_records,
       count(*) FILTER (micros > 86400000000) AS late_records,
       list(micros ORDER BY micros)[ceil(0.50 * records)::BIGINT] AS p50_lag,
       list(micros ORDER BY micros)[ceil(0.95 * records)::BIGINT] AS p95_lag,
       list(micros ORDER BY micros)[ceil(0.99 * records)::BIGINT] AS p99_lag,
       max(micros) AS max_lag
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(event_ts) AS micros FROM web_events)
GROUP BY ingest_date
