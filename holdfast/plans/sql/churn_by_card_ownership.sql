SELECT *, round(10000 * churned_customers / nullif(total_customer, 0)) / 100 AS churn_rate
FROM (
    SELECT category, count(DISTINCT customer_id) AS total_customer,
        sum(exited)::BIGINT AS churned_customers
    FROM accounts JOIN creditcard ON has_cr_card = credit_id
    GROUP BY ALL
)
