-- The last found lookup of each cache key.
SELECT cache_key, country_code, ts AS last_access, count(*) OVER same_key AS accesses
FROM found_lookups
WINDOW same_key AS (PARTITION BY cache_key)
QUALIFY row_number() OVER (same_key ORDER BY ts DESC, seq DESC) = 1
