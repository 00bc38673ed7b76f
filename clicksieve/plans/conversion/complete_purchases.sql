SELECT * FROM web_events WHERE id IN (SELECT id FROM judged WHERE purchase_ok)
