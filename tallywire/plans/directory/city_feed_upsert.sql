WITH latest AS (
    SELECT name, arg_max(country_code, seq) AS code, min(seq) AS first_seq
    FROM city_feed_clean
    GROUP BY name
)
SELECT
    coalesce(c.id, coalesce(max(c.id) OVER (), 0)
        + row_number() OVER (PARTITION BY c.id IS NULL ORDER BY first_seq)) AS id,
    name,
    coalesce(code, c.country_code) AS country_code,
    c.country_code AS previous_code,
    CASE
        WHEN c.id IS NULL THEN 'inserted'
        WHEN code IS NULL THEN 'untouched'
        WHEN code <> c.country_code THEN 'changed'
        ELSE 'confirmed'
    END AS outcome
FROM cities c
FULL JOIN latest USING (name)
