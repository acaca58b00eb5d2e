SELECT
    number + 1 AS gap_start,
    lead(number) OVER (ORDER BY number) - 1 AS gap_end,
    gap_end - number AS missing_count
FROM (
    SELECT DISTINCT try_cast(cdr_id_1 AS BIGINT) AS number
    FROM sms_records
    WHERE regexp_full_match(cdr_id_1, '\d{1,18}')
)
QUALIFY missing_count > 0
