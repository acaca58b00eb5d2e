SELECT
    CASE grouping(event_month, event_day, pay_type)
        WHEN 0 THEN 'pay_type' WHEN 1 THEN 'day' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    event_month, event_day, pay_type,
    count(*) AS record_count,
    sum(amount)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', event_day)::DATE AS event_month FROM labelled_charges)
GROUP BY ROLLUP (event_month, event_day, pay_type)
HAVING count(*) > 0
