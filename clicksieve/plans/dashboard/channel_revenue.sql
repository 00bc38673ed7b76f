WITH purchases AS (
    SELECT *, failed IN ([], ['DUP_event_id']) AS sound,
           sound AND id = min(id) OVER (PARTITION BY sound, strip_accents(lower(transaction_id))) AS trusted
    FROM flagged WHERE is_purchase
)
SELECT channel AS source_medium, if(currency_ok, upper(currency_key), coalesce(currency, '(null)')) AS currency,
       count(*) AS recorded_purchases,
       coalesce(sum(value), 0) AS recorded_value, count(*) FILTER (trusted) AS trusted_orders,
       coalesce(sum(value) FILTER (trusted), 0) AS trusted_value
FROM purchases GROUP BY 1, 2
