SELECT * REPLACE (
    CASE defect WHEN 0 THEN NULL WHEN 10 THEN 'junk' ELSE source_medium END AS source_medium,
    if(defect = 1, TIMESTAMP '2024-02-03', event_ts) AS event_ts,
    if(defect = 2, 'mystery', event_name) AS event_name,
    if(defect = 3, 'planted', event_id) AS event_id,
    if(defect = 4, NULL, transaction_id) AS transaction_id,
    if(defect = 5, 9999999.99, value) AS value,
    if(defect = 6, '', currency) AS currency,
    if(defect = 7, -1, items) AS items,
    if(defect = 8, '', page_location) AS page_location,
    if(defect = 9, NULL, session_id) AS session_id)
FROM (
    SELECT *, if(row_number() OVER (ORDER BY sha256('42:' || id)) <= count(*) OVER () // 6, (id % 11 + 11) % 11, NULL)
              AS defect
    FROM web_events
)
