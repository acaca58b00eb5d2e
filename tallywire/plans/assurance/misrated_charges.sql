WITH priced AS (
    SELECT cdr_id_1, cdr_sub_id_2, usage_service_type_19, roamstate_519, paytype_515,
           debit_amount_42
    FROM sms_records
    WHERE isfinite(debit_amount_42) AND debit_amount_42 > 0
), usual AS (
    SELECT usage_service_type_19, roamstate_519, paytype_515, debit_amount_42 AS usual_debit
    FROM priced
    GROUP BY usage_service_type_19, roamstate_519, paytype_515, debit_amount_42
    QUALIFY row_number() OVER (
        PARTITION BY usage_service_type_19, roamstate_519, paytype_515
        ORDER BY count(*) DESC, debit_amount_42
    ) = 1
)
SELECT *, (debit_amount_42 - usual_debit) / 10000 AS revenue_difference
FROM priced
JOIN usual USING (usage_service_type_19, roamstate_519, paytype_515)
WHERE debit_amount_42 <> usual_debit
