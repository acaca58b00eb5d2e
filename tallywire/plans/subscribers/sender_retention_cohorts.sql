WITH placed AS (
    SELECT sender, amount, date_trunc('week', event_day)::DATE AS week,
           min(week) OVER (PARTITION BY sender) AS cohort_week
    FROM timed_charges
    WHERE sender IS NOT NULL
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS week_no,
    count(DISTINCT sender) AS active_senders,
    count(DISTINCT sender) / size AS retention,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM placed
JOIN (SELECT cohort_week, count(DISTINCT sender) AS size FROM placed GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, size
