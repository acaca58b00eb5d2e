SELECT
    sender,
    sum(amount)::DOUBLE AS spend,
    row_number() OVER by_spend AS spend_rank,
    (sum(sum(amount)) OVER by_spend)::DOUBLE / (sum(sum(amount)) OVER ())::DOUBLE
        AS cumulative_share
FROM charges
WHERE sender IS NOT NULL AND amount > 0
GROUP BY sender
WINDOW by_spend AS (ORDER BY sum(amount) DESC, sender)
