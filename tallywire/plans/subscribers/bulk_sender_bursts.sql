WITH bursts AS (
    SELECT
        sender,
        count(*) OVER burst AS peak_count,
        event_time AS peak_end,
        count(DISTINCT recipient) OVER burst AS peak_recipients
    FROM timed_charges
    WHERE sender IS NOT NULL
    WINDOW burst AS (PARTITION BY sender ORDER BY event_time RANGE INTERVAL 599 SECOND PRECEDING)
)
SELECT * FROM bursts
WHERE peak_count >= 30
QUALIFY row_number() OVER (PARTITION BY sender ORDER BY peak_count DESC, peak_end) = 1
