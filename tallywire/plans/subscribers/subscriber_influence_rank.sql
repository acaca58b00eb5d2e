WITH RECURSIVE arcs AS (
    SELECT sender, recipient, count(*) / sum(count(*)) OVER (PARTITION BY sender) AS share
    FROM charges
    WHERE sender <> recipient
    GROUP BY sender, recipient
), everyone AS (
    SELECT subscriber, subscriber NOT IN (SELECT sender FROM arcs) AS is_silent
    FROM (SELECT sender AS subscriber FROM arcs UNION SELECT recipient FROM arcs)
), scores AS (
    SELECT 0 AS step, *, 1 / count(*) OVER () AS score FROM everyone
    UNION ALL
    SELECT
        step + 1, subscriber, is_silent,
        0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * sum(if(is_silent, score, 0)) OVER ()) / count(*) OVER ()
    FROM scores
    LEFT JOIN (
        SELECT recipient AS subscriber, sum(score * share) AS received
        FROM arcs JOIN scores ON subscriber = sender
        GROUP BY recipient
    ) USING (subscriber)
    WHERE step < 20
)
SELECT subscriber, score FROM scores WHERE step = 20
