-- The revenue of all 24 hours of every day with records.
SELECT hour_start, coalesce(sum(amount), 0)::DECIMAL(32, 10) AS amount
FROM (
    SELECT unnest(range(event_day, event_day + 1, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT event_day FROM timed_charges)
)
LEFT JOIN timed_charges ON date_trunc('hour', event_time) = hour_start
GROUP BY ALL
