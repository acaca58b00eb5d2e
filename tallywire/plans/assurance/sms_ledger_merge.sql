SELECT
    cdr_id_1, cdr_sub_id_2, record_date,
    amount::DOUBLE AS revenue,
    file_time,
    count(*) OVER piece AS deliveries
FROM charges
WHERE cdr_id_1 IS NOT NULL AND cdr_sub_id_2 IS NOT NULL
WINDOW piece AS (PARTITION BY cdr_id_1, cdr_sub_id_2)
QUALIFY row_number() OVER (
    piece ORDER BY file_time DESC, amount DESC NULLS LAST, record_date DESC NULLS LAST
) = 1
