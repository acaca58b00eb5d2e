SELECT
    seq,
    regexp_replace(city, (FROM padding), '', 'g') AS name,
    regexp_replace(countycode, (FROM padding), '', 'g') AS country_code
FROM city_feed
WHERE city <> '' AND countycode <> ''
