-- The records with a valid time.
SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS quarter_hour
FROM charges
WHERE event_time IS NOT NULL
