WITH daily AS (
    SELECT event_day, pay_type, coalesce(sum(amount), 0) AS amount
    FROM labelled_charges
    GROUP BY ALL
)
SELECT
    d.event_day, d.pay_type,
    d.amount::DOUBLE AS revenue,
    sum(past.amount) FILTER (past.event_day > d.event_day - 7)::DOUBLE / 7 AS average_7_days,
    sum(past.amount) FILTER (past.event_day = d.event_day - 7)::DOUBLE AS week_earlier,
    revenue / nullif(week_earlier, 0) AS week_ratio
FROM daily d
JOIN daily past
    ON past.pay_type IS NOT DISTINCT FROM d.pay_type
   AND past.event_day BETWEEN d.event_day - 7 AND d.event_day
GROUP BY d.event_day, d.pay_type, d.amount
