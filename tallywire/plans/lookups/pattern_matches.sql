-- Each lower-cased request with every city it matches as a pattern.
WITH asked AS (
    SELECT DISTINCT lower(city_name) AS request_text,
           regexp_matches(city_name, '[%_\\]') AS is_pattern
    FROM lookup_requests
), patterns AS MATERIALIZED (
    SELECT
        request_text,
        '(?s)' || array_to_string(list_transform(
            regexp_extract_all(request_text, '(?s)\\?.'),
            lambda token: CASE token
                WHEN '%' THEN '.*' WHEN '_' THEN '.' ELSE regexp_escape(token[-1]) END
        ), '') AS regex
    FROM asked
    WHERE is_pattern AND regexp_full_match(request_text, '(?s)(\\.|[^\\])*')
)
SELECT request_text, c.*
FROM asked JOIN cities c ON lower(name) = request_text
WHERE NOT is_pattern
UNION ALL
SELECT request_text, c.*
FROM patterns JOIN cities c ON regexp_full_match(lower(name), regex)
