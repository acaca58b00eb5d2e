WITH lines AS (
    SELECT
        paytype_515,
        try_strptime(record_date, '%Y/%m/%d %H:%M:%S') AS event_time,
        CASE WHEN abs(debit_amount_42) < 1e14
             THEN try_cast(debit_amount_42 AS DECIMAL(30, 4)) * 0.0001 END AS amount
    FROM sms_csv_scan
    WHERE regexp_full_match(record_date, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
      AND record_date NOT LIKE '0000%'
)
SELECT
    strftime(time_bucket(INTERVAL 15 MINUTE, event_time), '%H:%M:%S %Y/%m/%d') AS record_date,
    p.value AS pay_type,
    count(*) AS record_count,
    round(sum(amount), 2)::DOUBLE AS revenue,
    round(max(amount), 2)::DOUBLE AS max_revenue,
    round(min(amount), 2)::DOUBLE AS min_revenue
FROM lines
LEFT JOIN pay_types p ON p.paytype = paytype_515
WHERE event_time IS NOT NULL
GROUP BY ALL
