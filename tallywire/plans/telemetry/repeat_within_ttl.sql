SELECT
    seq, cache_key,
    lag(ts) OVER (PARTITION BY cache_key ORDER BY ts, seq) AS previous_access,
    coalesce(ts < previous_access + INTERVAL 600 SECOND, false) AS repeat_within_ttl
FROM found_lookups
