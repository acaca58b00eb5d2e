SELECT
    event_day,
    row_number() OVER (
        PARTITION BY event_day ORDER BY coalesce(sum(amount), 0) DESC, sender
    )::INTEGER AS revenue_rank,
    sender,
    count(*) AS record_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM timed_charges
WHERE sender IS NOT NULL
GROUP BY event_day, sender
QUALIFY revenue_rank <= 10
