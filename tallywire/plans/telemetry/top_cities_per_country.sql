SELECT
    country_code,
    row_number() OVER (country ORDER BY count(*) DESC, lower(city_name))::INTEGER AS demand_rank,
    lower(city_name) AS city,
    count(*) AS requests,
    count(*) FILTER (is_hit) AS hits,
    count(*) / sum(count(*)) OVER country AS country_share
FROM found_lookups
GROUP BY country_code, lower(city_name)
WINDOW country AS (PARTITION BY country_code)
QUALIFY demand_rank <= 3
