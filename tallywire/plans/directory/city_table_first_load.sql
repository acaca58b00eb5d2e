SELECT row_number() OVER (ORDER BY min(seq)) AS id, name, arg_max(country_code, seq) AS country_code
FROM city_feed_clean
GROUP BY name
