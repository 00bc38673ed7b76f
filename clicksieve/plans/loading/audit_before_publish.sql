WITH counted AS (
    SELECT batch_id,
           strip_accents(lower(event_name)) AS name,
           (event_ts > TIMESTAMP '2024-02-01')::INT
           + (event_id IS NOT NULL
              AND line_no > min(line_no) OVER (PARTITION BY batch_id, strip_accents(lower(event_id))))::INT
           + (name = 'purchase' AND coalesce(transaction_id, '') = '')::INT
           + (name = 'purchase' AND coalesce(value, 0) NOT BETWEEN 0.01 AND 1000000)::INT AS high,
           (source_medium IS NULL)::INT
           + (name NOT IN ('page_view', 'add_to_cart', 'begin_checkout', 'purchase'))::INT
           + (strip_accents(lower(coalesce(currency, ''))) NOT IN ('brl', 'usd', 'eur'))::INT
           + (name = 'purchase' AND coalesce(items, 0) NOT BETWEEN 1 AND 1000)::INT
           + coalesce(NOT regexp_matches(strip_accents(lower(page_location)), '^https?://'), false)::INT AS medium,
           (page_location IS NULL)::INT + (session_id IS NULL)::INT AS low
    FROM loadable_lines
)
SELECT batch_id, count(*) AS records, count(*) FILTER (high + medium + low > 0) AS bad_records,
       sum(high)::BIGINT AS high_violations, sum(medium)::BIGINT AS medium_violations,
       sum(low)::BIGINT AS low_violations, if(high_violations = 0, 'PUBLISH', 'HOLD') AS decision
FROM counted GROUP BY batch_id
