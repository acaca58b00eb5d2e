SELECT
    seq,
    city_name AS city,
    coalesce(cached.country_code, found.country_code) AS country_code,
    CASE WHEN cached.country_code IS NOT NULL THEN 'Hit'
         WHEN found.country_code IS NOT NULL THEN 'Miss' END AS cache_status
FROM lookup_requests
LEFT JOIN cache_entries cached
    ON cache_key = 'city:' || lower(city_name) AND cached.country_code <> ''
LEFT JOIN (
    SELECT request_text, arg_min(country_code, id) AS country_code
    FROM pattern_matches
    GROUP BY ALL
) found ON request_text = lower(city_name)
