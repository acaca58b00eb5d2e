SELECT cdr_id_1, cdr_sub_id_2, sender, event_time, (-amount)::DOUBLE AS refunded
FROM timed_charges refund
WHERE sender IS NOT NULL AND amount < 0 AND NOT EXISTS (
    FROM timed_charges c
    WHERE c.sender = refund.sender AND c.amount = -refund.amount
      AND c.event_time <= refund.event_time
)
