WITH quarters AS (
    SELECT unnest(range(event_day, event_day + 1, INTERVAL 15 MINUTE)) AS window_start
    FROM (SELECT DISTINCT event_day FROM labelled_charges)
), cells AS (
    SELECT window_start, unnest((SELECT list(DISTINCT pay_type) FROM labelled_charges)) AS pay_type
    FROM quarters
), totals AS (
    SELECT window_start, cells.pay_type, count(event_time) AS record_count,
           coalesce(sum(amount), 0) AS amount
    FROM cells
    LEFT JOIN labelled_charges c
        ON c.quarter_hour = window_start AND c.pay_type IS NOT DISTINCT FROM cells.pay_type
    GROUP BY ALL
)
SELECT
    window_start, pay_type, record_count,
    amount::DOUBLE AS revenue,
    (sum(amount) OVER (PARTITION BY window_start::DATE, pay_type ORDER BY window_start))::DOUBLE
        AS day_to_date_revenue
FROM totals
