WITH lookups AS (
    SELECT DISTINCT
        seq,
        ts::DATE AS log_day,
        CASE WHEN country_code IS NULL THEN 'NotFound'
             WHEN cache_status = 'Hit' THEN 'Hit' ELSE 'Miss' END AS outcome,
        (epoch_us(finished_at) - epoch_us(ts)) / 1000 AS latency
    FROM access_log
), sorted AS (
    SELECT log_day, outcome, count(*) AS n, list(latency ORDER BY latency) AS latencies
    FROM lookups
    GROUP BY ALL
)
SELECT
    log_day, outcome,
    n AS lookups,
    list_avg(latencies) AS mean_ms,
    latencies[(50 * n + 99) // 100] AS p50_ms,
    latencies[(95 * n + 99) // 100] AS p95_ms,
    latencies[(99 * n + 99) // 100] AS p99_ms,
    latencies[n] AS max_ms
FROM sorted
