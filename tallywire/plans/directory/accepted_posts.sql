-- The valid posts, decoded.
SELECT seq, ts, name, country_code
FROM city_posts_validate
JOIN city_posts USING (seq)
WHERE reason IS NULL
