WITH daily AS (
    SELECT check_name, ingested_at::DATE AS ingest_date, count(*) AS records,
           count(*) FILTER (list_contains(failed, check_name)) AS violations
    FROM (SELECT *, unnest((SELECT list(check_name) FROM checks)) AS check_name FROM flagged) GROUP BY ALL
),
based AS (
    SELECT *, (SELECT sum(violations) / sum(records) FROM daily b
               WHERE b.check_name = d.check_name AND d.ingest_date - b.ingest_date BETWEEN 1 AND 7) AS p
    FROM daily d
)
SELECT * RENAME (p AS baseline_rate),
       if(p > 0 AND p < 1, (violations / records - p) / sqrt(p * (1 - p) / records), NULL) AS z_score,
       coalesce(z_score > 3 OR (p = 0 AND violations > 0), false) AS is_spike
FROM based
