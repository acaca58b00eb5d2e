WITH RECURSIVE contacts AS (
    SELECT sender, recipient FROM charges WHERE sender <> recipient
    INTERSECT
    SELECT recipient, sender FROM charges
), reached (subscriber, component) USING KEY (subscriber) AS (
    SELECT DISTINCT sender, sender FROM contacts
    UNION ALL
    SELECT c.recipient, min(r.component)
    FROM reached r
    JOIN contacts c ON c.sender = r.subscriber
    JOIN recurring.reached known ON known.subscriber = c.recipient
    WHERE r.component < known.component
    GROUP BY c.recipient
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM reached
