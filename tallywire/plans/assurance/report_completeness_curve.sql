SELECT
    wait_seconds,
    count(event_time) AS missing_count,
    count(event_time) / nullif((SELECT count(*) FROM timed_charges), 0) AS missing_share,
    coalesce(sum(amount), 0)::DOUBLE AS missing_revenue
FROM (SELECT unnest([900, 3600, 7200, 21600, 86400, 259200, 604800]) AS wait_seconds)
LEFT JOIN timed_charges ON file_time - quarter_hour > to_seconds(900 + wait_seconds)
GROUP BY wait_seconds
