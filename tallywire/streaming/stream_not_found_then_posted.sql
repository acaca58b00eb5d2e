SELECT DISTINCT
    l.seq AS lookup_seq,
    post.seq AS post_seq,
    city_name,
    post.country_code,
    (epoch_us(post.ts) - epoch_us(l.ts)) / 1e6 AS wait_seconds
FROM access_log l
JOIN accepted_posts post
    ON lower(name) = lower(city_name) AND post.ts BETWEEN l.ts AND l.ts + INTERVAL 24 HOUR
WHERE l.country_code IS NULL
