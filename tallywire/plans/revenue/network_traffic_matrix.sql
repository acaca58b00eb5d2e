WITH flows AS (
    SELECT
        date_trunc('month', event_day)::DATE AS event_month,
        if(regexp_full_match(sender, '\d{15}'), sender[:5], 'unknown') AS from_network,
        if(regexp_full_match(recipient, '\d{15}'), recipient[:5], 'unknown') AS to_network,
        count(*) AS record_count,
        sum(amount)::DOUBLE AS revenue
    FROM timed_charges
    GROUP BY ALL
)
SELECT f.*, f.record_count - coalesce(back.record_count, 0) AS net_count
FROM flows f
LEFT JOIN flows back
    ON back.event_month = f.event_month
   AND back.from_network = f.to_network
   AND back.to_network = f.from_network
