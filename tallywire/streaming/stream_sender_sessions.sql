WITH gaps AS (
    SELECT sender, event_time, amount,
           event_time - lag(event_time) OVER (PARTITION BY sender ORDER BY event_time) AS gap
    FROM timed_charges
    WHERE sender IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND)
        OVER (PARTITION BY sender ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT sender, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS record_count, sum(amount)::DOUBLE AS revenue
FROM numbered
GROUP BY sender, session_no
