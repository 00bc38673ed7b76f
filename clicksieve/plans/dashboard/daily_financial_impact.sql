WITH purchases AS (
    SELECT *, min(coalesce(currency, '(null)')) OVER (PARTITION BY coalesce(currency_key, '(null)')) AS shown_currency
    FROM flagged WHERE is_purchase
)
SELECT event_date, channel AS source_medium, shown_currency AS currency,
       year(event_date)::INT AS year, quarter(event_date)::INT AS quarter, month(event_date)::INT AS month,
       count(*) AS purchases, coalesce(sum(value), 0) AS total_value,
       count(*) FILTER (bad) AS bad_purchases, coalesce(sum(value) FILTER (bad), 0) AS bad_value
FROM purchases GROUP BY 1, 2, 3
