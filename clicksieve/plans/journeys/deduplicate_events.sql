SELECT * FROM web_events JOIN (SELECT kept_id AS id, count(*) AS copies FROM flagged GROUP BY kept_id) USING (id)
