SELECT
    cdr_id_1, cdr_sub_id_2, paytype_515, event_time,
    amount::DOUBLE AS revenue_toman,
    p.value AS pay_type
FROM charges
LEFT JOIN pay_types p ON p.paytype = paytype_515
