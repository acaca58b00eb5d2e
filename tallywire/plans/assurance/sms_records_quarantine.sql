SELECT
    source_file, cdr_id_1, cdr_sub_id_2, record_date, paytype_515,
    CASE
        WHEN record_date IS NULL THEN 'missing_time'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN amount IS NULL THEN 'bad_debit'
        WHEN paytype IS NULL THEN 'unknown_pay_type'
    END AS reason
FROM charges
LEFT JOIN (SELECT DISTINCT paytype FROM pay_types) ON paytype = paytype_515
WHERE reason IS NOT NULL
