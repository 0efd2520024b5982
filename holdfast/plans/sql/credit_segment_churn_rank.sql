SELECT *, (dense_rank() OVER (ORDER BY churned_customers DESC))::INT AS credit_rank
FROM (
    SELECT credit_score_segment, credit_score_range,
        count(DISTINCT customer_id) AS churned_customers
    FROM accounts
    WHERE exited = 1
    GROUP BY ALL
)
