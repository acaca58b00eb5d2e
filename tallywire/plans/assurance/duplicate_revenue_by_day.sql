SELECT
    event_day,
    sum(copies)::BIGINT AS delivered_count,
    coalesce(sum(amount * copies), 0)::DOUBLE AS delivered_revenue,
    sum(copies - 1)::BIGINT AS surplus_count,
    coalesce(sum(amount * (copies - 1)), 0)::DOUBLE AS surplus_revenue
FROM distinct_charges
GROUP BY event_day
