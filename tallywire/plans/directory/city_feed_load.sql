WITH changes AS (
    SELECT
        row_number() OVER (ORDER BY file_name, row_no) AS seq,
        regexp_replace(city, (FROM padding), '', 'g') AS name,
        regexp_replace(countycode, (FROM padding), '', 'g') AS code
    FROM city_feed_scan
    WHERE city IS NOT NULL AND countycode IS NOT NULL
), latest AS (
    SELECT name, arg_max(code, seq) AS code, min(seq) AS first_seq FROM changes GROUP BY name
)
SELECT
    coalesce(c.id, coalesce(max(c.id) OVER (), 0)
        + row_number() OVER (PARTITION BY c.id IS NULL ORDER BY first_seq)) AS id,
    name,
    coalesce(code, c.country_code) AS country_code
FROM cities c
FULL JOIN latest USING (name)
