SELECT
    event_day,
    pay_type,
    count(*) AS record_count,
    round(sum(amount), 2)::DOUBLE AS revenue,
    max(max(file_time)) OVER (PARTITION BY event_day) >= TIMESTAMP '2024-03-15' AS refreshed
FROM labelled_charges
GROUP BY event_day, pay_type
