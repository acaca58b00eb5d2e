-- One row of nulls that counts for nothing keeps every column in the profile of an empty table.
WITH weighted AS (
    SELECT * EXCLUDE (source_file, file_time)
        REPLACE (if(debit_amount_42 = 0, 0, debit_amount_42) AS debit_amount_42), 1 AS weight
    FROM sms_records
    UNION ALL BY NAME
    SELECT 0 AS weight
), frequencies AS (
    SELECT column_name, value, sum(weight) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (weight))::VARCHAR, weight FROM weighted)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n) FILTER (value IS NULL)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0)::BIGINT AS top_count,
    max(length(value)) FILTER (column_name NOT IN ('paytype_515', 'debit_amount_42'))::INTEGER
        AS max_length
FROM frequencies
GROUP BY column_name
