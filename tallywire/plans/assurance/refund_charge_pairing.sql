-- Replays each sender's refunds of one amount in order, counting the charges taken so far.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        sender, amount, event_time, cdr_id_1, cdr_sub_id_2,
        row_number() OVER (
            PARTITION BY sender, amount
            ORDER BY event_time NULLS LAST, cdr_id_1 NULLS FIRST, cdr_sub_id_2 NULLS FIRST
        ) AS place
    FROM (SELECT DISTINCT * EXCLUDE (source_file, file_time) FROM charges WHERE amount <> 0)
), replay AS (
    SELECT DISTINCT sender, amount, 0::BIGINT AS place, 0::BIGINT AS taken, false AS backed
    FROM numbered
    WHERE amount < 0
    UNION ALL
    SELECT r.sender, r.amount, r.place, p.taken + (c.place NOT NULL)::INTEGER, c.place NOT NULL
    FROM replay p
    JOIN numbered r ON r.sender = p.sender AND r.amount = p.amount AND r.place = p.place + 1
    LEFT JOIN numbered c ON c.sender = r.sender AND c.amount = -r.amount
        AND c.place = p.taken + 1 AND c.event_time <= r.event_time
)
SELECT
    r.sender,
    r.cdr_id_1 AS refund_id,
    r.cdr_sub_id_2 AS refund_sub_id,
    r.event_time AS refund_time,
    (-r.amount)::DOUBLE AS amount,
    coalesce(p.backed, false) AS backed,
    c.cdr_id_1 AS charge_id,
    c.cdr_sub_id_2 AS charge_sub_id,
    c.event_time AS charge_time
FROM numbered r
LEFT JOIN replay p ON p.sender = r.sender AND p.amount = r.amount AND p.place = r.place AND p.backed
LEFT JOIN numbered c ON c.sender = r.sender AND c.amount = -r.amount AND c.place = p.taken
WHERE r.amount < 0
