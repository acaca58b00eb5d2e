SELECT 'feed' AS source, count(*) AS rows_read, count(*) - count(name) AS skipped,
       count(name) AS success, 0::BIGINT AS errors
FROM city_feed
LEFT JOIN city_feed_clean USING (seq)
UNION ALL
SELECT 'posts', count(*), 0, count(*) - count(reason), count(reason)
FROM city_posts_validate
