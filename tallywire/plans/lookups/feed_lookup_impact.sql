SELECT text AS request_text, requests, stored.country_code AS code_before, code_after
FROM (SELECT lower(city_name) AS text, count(*) AS requests FROM lookup_requests GROUP BY ALL)
JOIN (
    SELECT lower(name) AS text, arg_min(country_code, id) AS code_after
    FROM city_feed_upsert
    GROUP BY ALL
) USING (text)
LEFT JOIN answering_cities stored USING (text)
WHERE code_before IS DISTINCT FROM code_after
