-- The timed records, once per listing of their pay-type code.
SELECT c.*, p.value AS pay_type
FROM timed_charges c
LEFT JOIN pay_types p ON p.paytype = c.paytype_515
