SELECT min(coalesce(currency, '(null)')) AS currency, count(*) AS purchases, coalesce(sum(value), 0) AS total_value,
       count(*) FILTER (bad) AS bad_purchases, coalesce(sum(value) FILTER (bad), 0) AS bad_value
FROM flagged WHERE is_purchase GROUP BY coalesce(currency_key, '(null)')
