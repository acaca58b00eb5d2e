WITH writes AS (
    SELECT name, arg_min(country_code, id) AS country_code,
           '-infinity'::TIMESTAMP AS ts, min(id) AS seq
    FROM cities
    GROUP BY name
    UNION ALL BY NAME
    SELECT * FROM accepted_posts
), known AS (
    SELECT r.seq, r.city_name, w.name, min((w.ts, w.seq)) AS added,
           arg_max(w.country_code, (w.ts, w.seq)) AS country_code
    FROM lookup_requests r
    LEFT JOIN writes w ON lower(w.name) = lower(r.city_name) AND w.ts <= r.ts
    GROUP BY r.seq, r.city_name, w.name
)
SELECT seq, city_name AS city, name AS matched_name, country_code
FROM known
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY added) = 1
