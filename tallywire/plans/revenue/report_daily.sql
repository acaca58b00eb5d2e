SELECT
    strftime(event_day, '%Y/%m/%d') AS date,
    round(sum(amount), 2)::DOUBLE AS daily_revenue_toman
FROM labelled_charges
GROUP BY ALL
