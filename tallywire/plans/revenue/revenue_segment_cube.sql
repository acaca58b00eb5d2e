SELECT
    grouping(be_id_30, roamstate_519, usage_service_type_19)::INTEGER AS summed_over,
    be_id_30, roamstate_519, usage_service_type_19,
    count(*) AS record_count,
    count(DISTINCT sender) AS senders,
    sum(amount)::DOUBLE AS revenue
FROM charges
GROUP BY CUBE (be_id_30, roamstate_519, usage_service_type_19)
HAVING count(*) > 0
