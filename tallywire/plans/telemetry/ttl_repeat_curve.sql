SELECT
    ttl_seconds,
    count(seq) AS repeats,
    count(seq) FILTER (NOT is_hit) AS missed_repeats,
    count(seq) / nullif((SELECT count(*) FROM found_lookups), 0) AS repeat_share
FROM (SELECT unnest([60, 300, 600, 1800, 3600, 86400]) AS ttl_seconds)
LEFT JOIN (SELECT * FROM repeat_within_ttl JOIN found_lookups USING (seq, cache_key))
    ON ts < previous_access + to_seconds(ttl_seconds)
GROUP BY ttl_seconds
