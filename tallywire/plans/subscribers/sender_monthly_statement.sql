SELECT
    sender,
    date_trunc('month', event_day)::DATE AS event_month,
    count(*) AS record_count,
    count(DISTINCT recipient) AS recipients,
    count(DISTINCT event_day) AS active_days,
    count(*) FILTER (roamstate_519 IN ('1', '2')) AS roaming_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE AS charged,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DOUBLE AS refunded
FROM distinct_charges
WHERE sender IS NOT NULL
GROUP BY ALL
