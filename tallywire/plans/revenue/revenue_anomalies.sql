WITH centred AS (
    SELECT *, median(amount) OVER (PARTITION BY hour(hour_start)) AS usual FROM hourly_revenue
), measured AS (
    SELECT *, median(abs(amount - usual)) OVER (PARTITION BY hour(hour_start)) AS deviation
    FROM centred
)
SELECT
    hour_start,
    amount::DOUBLE AS revenue,
    usual::DOUBLE AS usual_revenue,
    deviation::DOUBLE AS usual_deviation,
    if(amount > usual, 'surge', 'drop') AS direction
FROM measured
WHERE deviation > 0 AND abs(amount - usual) > 5 * deviation
