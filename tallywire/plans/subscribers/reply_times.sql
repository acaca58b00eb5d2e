WITH sent AS (
    SELECT DISTINCT sender, recipient, event_time FROM timed_charges WHERE sender <> recipient
), waits AS (
    SELECT m.event_time, epoch(min(reply.event_time)) - epoch(m.event_time) AS wait
    FROM sent m
    LEFT JOIN sent reply
        ON reply.sender = m.recipient AND reply.recipient = m.sender
       AND reply.event_time > m.event_time
       AND reply.event_time <= m.event_time + INTERVAL 1 HOUR
    GROUP BY m.sender, m.recipient, m.event_time
)
SELECT event_time::DATE AS event_day, count(*) AS messages, count(wait) AS answered,
       median(wait) AS median_reply_seconds
FROM waits
GROUP BY ALL
