SELECT date_trunc('hour', ts) AS hour_start, count(*) AS lookups, max(alive) AS peak_keys,
       count(*) FILTER (alive > 10) AS over_capacity
FROM (
    SELECT l.ts, count(DISTINCT recent.cache_key) AS alive
    FROM found_lookups l
    JOIN found_lookups recent ON recent.ts > l.ts - INTERVAL 600 SECOND AND recent.ts <= l.ts
    GROUP BY l.seq, l.ts
)
GROUP BY ALL
