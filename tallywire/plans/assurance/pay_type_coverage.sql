WITH used AS (
    SELECT paytype_515 AS code, count(*) AS records, sum(amount) AS amount
    FROM charges
    GROUP BY ALL
), listed AS (
    SELECT paytype AS code, count(*) AS listings, max(value) AS label FROM pay_types GROUP BY ALL
)
SELECT
    coalesce(used.code, listed.code) AS paytype,
    coalesce(records, 0) AS record_count,
    coalesce(listings, 0) AS label_rows,
    amount::DOUBLE AS revenue,
    CASE
        WHEN paytype IS NULL THEN 'no_code'
        WHEN listings IS NULL THEN 'unknown'
        WHEN listings > 1 THEN 'multiplied'
        WHEN label IS NULL THEN 'unlabelled'
        WHEN records IS NULL THEN 'unused'
        ELSE 'ok'
    END AS status
FROM used
FULL JOIN listed ON used.code IS NOT DISTINCT FROM listed.code
