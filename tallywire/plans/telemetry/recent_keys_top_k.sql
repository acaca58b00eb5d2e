WITH hours AS (
    SELECT DISTINCT date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS as_of FROM found_lookups
), alive AS (
    SELECT as_of, cache_key, country_code, ts AS last_access
    FROM hours
    JOIN found_lookups ON ts > as_of - INTERVAL 600 SECOND AND ts <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, cache_key ORDER BY ts DESC, seq DESC) = 1
)
SELECT
    as_of,
    row_number() OVER (PARTITION BY as_of ORDER BY last_access DESC, cache_key DESC)::INTEGER
        AS recency_rank,
    cache_key, country_code, last_access
FROM alive
QUALIFY recency_rank <= 10
