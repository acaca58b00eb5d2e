SELECT hit.seq, city_name, hit.country_code AS served_code,
       post.country_code AS posted_code, post.ts AS posted_at
FROM found_lookups hit
JOIN accepted_posts post ON lower(name) = lower(city_name) AND post.ts <= hit.ts
WHERE is_hit
QUALIFY row_number() OVER (PARTITION BY hit.seq ORDER BY post.ts DESC, post.seq DESC) = 1
    AND served_code <> posted_code
