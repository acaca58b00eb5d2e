-- Each lookup that was answered with a code, once.
SELECT DISTINCT
    *,
    'city:' || lower(city_name) AS cache_key,
    cache_status IS NOT DISTINCT FROM 'Hit' AS is_hit,
    (epoch_us(finished_at) - epoch_us(ts)) / 1000 AS latency
FROM access_log
WHERE country_code IS NOT NULL
