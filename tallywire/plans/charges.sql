-- Every charging record with its time and its revenue, each null where unusable.
SELECT
    *,
    CASE WHEN regexp_full_match(record_date, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
          AND record_date NOT LIKE '0000%'
         THEN try_strptime(record_date, '%Y/%m/%d %H:%M:%S') END AS event_time,
    event_time::DATE AS event_day,
    CASE WHEN abs(debit_amount_42) < 1e14
         THEN try_cast(debit_amount_42 AS DECIMAL(30, 4)) * 0.0001 END AS amount,
    callingpartyimsi_494 AS sender,
    calledpartyimsi_495 AS recipient
FROM sms_records
