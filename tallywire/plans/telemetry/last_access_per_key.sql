SELECT * FROM latest_lookups
UNION ALL
SELECT *, 0 FROM cache_entries WHERE cache_key NOT IN (SELECT cache_key FROM latest_lookups)
