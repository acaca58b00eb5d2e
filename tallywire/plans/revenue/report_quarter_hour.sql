SELECT
    strftime(quarter_hour, '%H:%M:%S %Y/%m/%d') AS record_date,
    pay_type,
    count(*) AS record_count,
    round(sum(amount), 2)::DOUBLE AS revenue,
    round(max(amount), 2)::DOUBLE AS max_revenue,
    round(min(amount), 2)::DOUBLE AS min_revenue
FROM labelled_charges
GROUP BY quarter_hour, pay_type
