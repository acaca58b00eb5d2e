WITH writes AS (
    SELECT name, arg_min(country_code, id) AS country_code FROM cities GROUP BY name
    UNION ALL BY NAME
    SELECT * FROM accepted_posts
), changes AS (
    SELECT * FROM writes
    QUALIFY country_code IS DISTINCT FROM
        lag(country_code) OVER (PARTITION BY name ORDER BY seq NULLS FIRST)
)
SELECT
    name,
    (row_number() OVER history)::INTEGER AS version_no,
    country_code,
    ts AS valid_from,
    lead(ts) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY name ORDER BY seq NULLS FIRST)
