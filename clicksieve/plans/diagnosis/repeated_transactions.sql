SELECT id, transaction_id, currency, value, first(id) OVER orders AS original_id,
       coalesce(event_key = first(event_key) OVER orders, false) AS same_event_id,
       (value IS NOT DISTINCT FROM first(value) OVER orders)
           AND (currency_key IS NOT DISTINCT FROM first(currency_key) OVER orders) AS same_amount
FROM folded WHERE name = 'purchase' AND transaction_id <> ''
WINDOW orders AS (PARTITION BY strip_accents(lower(transaction_id)) ORDER BY id)
QUALIFY id > original_id
