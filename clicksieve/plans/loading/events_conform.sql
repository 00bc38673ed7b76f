-- The stored events meet the contract already.
SELECT * FROM web_events
