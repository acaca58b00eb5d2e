SELECT
    pattern, requests,
    count(id) AS match_count,
    min(id) AS city_id,
    arg_min(name, id) AS name,
    arg_min(country_code, id) AS country_code
FROM (
    SELECT city_name AS pattern, count(*) AS requests
    FROM lookup_requests
    WHERE regexp_matches(city_name, '[%_\\]')
    GROUP BY ALL
)
LEFT JOIN pattern_matches ON request_text = lower(pattern)
GROUP BY pattern, requests
