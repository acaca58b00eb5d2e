WITH codes AS (
    SELECT sender, event_time, max(paytype_515) AS paytype
    FROM timed_charges
    WHERE sender IS NOT NULL AND paytype_515 IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM codes
    QUALIFY paytype IS DISTINCT FROM lag(paytype) OVER (PARTITION BY sender ORDER BY event_time)
)
SELECT
    sender,
    (row_number() OVER history)::INTEGER AS period_no,
    paytype,
    event_time AS valid_from,
    lead(event_time) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY sender ORDER BY event_time)
