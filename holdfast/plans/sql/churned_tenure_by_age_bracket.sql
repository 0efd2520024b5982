SELECT age_bracket, count(DISTINCT customer_id) AS total_churn_customer,
    round(10000 * sum(tenure) / count(tenure)) / 10000 AS avg_tenure
FROM pairs
WHERE exited = 1
GROUP BY ALL
