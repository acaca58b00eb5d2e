WITH spans AS (
    SELECT *, unnest(generate_series(event_day, event_day + INTERVAL 23 HOUR, INTERVAL 15 MINUTE))
        AS busy_start
    FROM (SELECT event_day, be_id_30, count(*) AS day_count FROM timed_charges GROUP BY ALL)
)
SELECT s.event_day, s.be_id_30, busy_start, count(*) AS busy_count, day_count,
       count(*) / day_count AS busy_share
FROM spans s
JOIN timed_charges c
    ON c.event_day = s.event_day
   AND c.be_id_30 IS NOT DISTINCT FROM s.be_id_30
   AND c.event_time >= busy_start AND c.event_time < busy_start + INTERVAL 1 HOUR
GROUP BY s.event_day, s.be_id_30, busy_start, day_count
QUALIFY row_number() OVER (
    PARTITION BY s.event_day, s.be_id_30 ORDER BY count(*) DESC, busy_start
) = 1
