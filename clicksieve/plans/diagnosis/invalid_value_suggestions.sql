WITH options AS (
    SELECT 'event_name' AS column_name, event_name AS raw_text, ingested_at,
           unnest(['page_view', 'add_to_cart', 'begin_checkout', 'purchase']) AS suggestion
    FROM judged WHERE NOT name_ok
    UNION ALL
    SELECT 'currency', currency, ingested_at, unnest(['BRL', 'USD', 'EUR'])
    FROM judged WHERE NOT currency_ok AND currency IS NOT NULL
)
-- levenshtein counts bytes, so every character beyond ASCII is first made a single one.
SELECT column_name, raw_text, count(*) AS records, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       suggestion, levenshtein(lower(regexp_replace(raw_text, '[^[:ascii:]]', '?', 'g')), lower(suggestion)) AS distance
FROM options GROUP BY column_name, raw_text, suggestion
QUALIFY row_number() OVER (PARTITION BY column_name, raw_text ORDER BY distance, suggestion) = 1
