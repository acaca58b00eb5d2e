WITH added AS (
    SELECT event_day, file_time::DATE AS delivery_day, count(*) AS n,
           coalesce(sum(amount), 0) AS amount
    FROM timed_charges
    GROUP BY ALL
)
SELECT
    event_day, delivery_day,
    n AS added_count,
    amount::DOUBLE AS added_revenue,
    (sum(n) OVER so_far)::BIGINT AS known_count,
    (sum(amount) OVER so_far)::DOUBLE AS known_revenue,
    delivery_day = max(delivery_day) OVER (PARTITION BY event_day) AS is_final
FROM added
WINDOW so_far AS (PARTITION BY event_day ORDER BY delivery_day)
