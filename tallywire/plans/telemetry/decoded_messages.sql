-- The topic's messages with their members, each null where missing or ill-formed.
SELECT
    partition_no, msg_offset, ts,
    CASE WHEN json_type(message, '$.response_time_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (message ->> '$.response_time_ms')::DOUBLE END AS response_time_ms,
    CASE WHEN (message ->> '$.cache_status') IN ('Hit', 'Miss')
         THEN message ->> '$.cache_status' END AS cache_status,
    CASE WHEN json_type(message, '$.cache_hit_percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (message ->> '$.cache_hit_percentage')::DOUBLE END AS cache_hit_percentage
FROM (SELECT *, try_cast(payload AS JSON) AS message FROM telemetry_messages)
