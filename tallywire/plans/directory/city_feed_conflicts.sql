WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY name, country_code) AS votes FROM city_feed_clean
)
SELECT
    name,
    count(DISTINCT country_code) AS codes,
    last(country_code ORDER BY seq) AS last_code,
    last(votes ORDER BY seq) AS last_code_rows,
    last(country_code ORDER BY votes, seq) AS usual_code,
    max(votes) AS usual_code_rows
FROM voted
GROUP BY name
HAVING codes > 1
