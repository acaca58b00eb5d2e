WITH lines AS (
    SELECT
        file_name,
        unnest(list_filter(regexp_split_to_array(content, '\r?\n'),
                           lambda line: regexp_matches(line, '\S'))[2:]) AS line
    FROM sms_csv_files
), fields AS (
    SELECT
        file_name,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')
        ) AS f
    FROM lines
)
SELECT
    file_name,
    f[1] AS roamstate_519,
    f[2] AS cust_local_start_date_15,
    f[3] AS cdr_id_1,
    f[4] AS cdr_sub_id_2,
    f[5] AS cdr_type_3,
    f[6] AS split_cdr_reason_4,
    f[7] AS record_date,
    CASE WHEN regexp_full_match(f[8], '[+-]?\d+') THEN try_cast(f[8] AS INTEGER) END AS paytype_515,
    CASE WHEN regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
         THEN try_cast(f[9] AS DOUBLE) END AS debit_amount_42,
    f[10] AS serviceflow_498,
    f[11] AS eventsource_cate_17,
    f[12] AS usage_service_type_19,
    f[13] AS specialnumberindicator_534,
    f[14] AS be_id_30,
    f[15] AS calledpartyimsi_495,
    f[16] AS callingpartyimsi_494
FROM fields
