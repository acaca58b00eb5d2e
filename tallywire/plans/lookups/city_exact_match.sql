SELECT * FROM cities WHERE name IN (SELECT city_name FROM lookup_requests)
