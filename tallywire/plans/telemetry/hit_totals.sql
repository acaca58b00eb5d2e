SELECT
    ts::DATE AS log_day,
    count(*) AS total_requests,
    count(*) FILTER (is_hit) AS total_hits,
    printf('%.2f', total_hits / nullif(total_requests, 0) * 100)::DOUBLE AS cache_hit_percentage
FROM found_lookups
GROUP BY ROLLUP (log_day)
