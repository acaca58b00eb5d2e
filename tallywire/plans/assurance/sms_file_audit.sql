SELECT
    source_file,
    count(*) AS record_count,
    count(*) - count(event_time) AS untimed_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) FILTER (file_time > event_time + INTERVAL 2 HOUR) AS late_count,
    floor(max(epoch_us(file_time) - epoch_us(event_time)) / 1e6)::BIGINT AS max_delay_seconds,
    sum(amount)::DOUBLE AS revenue
FROM charges
GROUP BY source_file
