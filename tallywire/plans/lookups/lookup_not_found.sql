SELECT lower(city_name) AS request_text, count(*) AS requests,
       min(ts) AS first_asked, max(ts) AS last_asked
FROM lookup_requests
WHERE lower(city_name) NOT IN (SELECT request_text FROM pattern_matches)
GROUP BY ALL
