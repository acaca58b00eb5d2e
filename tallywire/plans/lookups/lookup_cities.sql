SELECT seq, city_name AS city, id AS city_id, country_code
FROM lookup_requests
JOIN answering_cities ON text = lower(city_name)
