SELECT cache_key, country_code, last_access, last_access + INTERVAL 600 SECOND AS expires_at
FROM latest_lookups
WHERE expires_at > (SELECT max(ts) FROM found_lookups)
