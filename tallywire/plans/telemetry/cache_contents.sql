SELECT row_number() OVER (ORDER BY last_access DESC, cache_key DESC)::INTEGER AS recency_rank, *
FROM live_keys
QUALIFY recency_rank <= 10
