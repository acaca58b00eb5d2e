SELECT date_trunc('hour', ts) AS hour_start, country_code, count(*) AS requests
FROM lookup_requests
LEFT JOIN answering_cities ON text = lower(city_name)
GROUP BY ALL
