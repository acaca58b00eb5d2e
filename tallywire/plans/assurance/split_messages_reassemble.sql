WITH latest AS (
    SELECT cdr_id_1, try_cast(cdr_sub_id_2 AS BIGINT) AS piece, amount
    FROM charges
    WHERE cdr_id_1 IS NOT NULL AND regexp_full_match(cdr_sub_id_2, '\d{1,9}') AND piece > 0
    QUALIFY row_number() OVER (
        PARTITION BY cdr_id_1, piece ORDER BY file_time DESC, amount DESC NULLS LAST
    ) = 1
)
SELECT
    cdr_id_1,
    count(*) AS pieces,
    max(piece) AS highest_piece,
    max(piece) - count(*) AS missing_pieces,
    sum(amount)::DOUBLE AS revenue
FROM latest
GROUP BY cdr_id_1
