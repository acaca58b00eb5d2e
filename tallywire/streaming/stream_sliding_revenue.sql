SELECT window_start, pay_type, count(*) AS record_count, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT *, quarter_hour - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM labelled_charges
)
GROUP BY ALL
