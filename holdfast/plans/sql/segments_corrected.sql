SELECT *, round(10000 * churned_customers / number_of_customers) / 100 AS churn_rate
FROM (
    SELECT
        CASE WHEN balance > 200000 THEN 'Very High' WHEN balance > 150000 THEN 'High'
            WHEN balance > 100000 THEN 'Medium' WHEN balance > 50000 THEN 'Low'
            WHEN balance >= 0 THEN 'Very Low' ELSE 'Unknown' END AS balance_range,
        CASE WHEN age IS NULL OR age < 18 OR age > 60 THEN 'Old' WHEN age > 40 THEN 'Middle aged'
            ELSE 'Adult' END AS age_bucket,
        count(DISTINCT customer_id) AS number_of_customers,
        count(DISTINCT customer_id) FILTER (exited = 1) AS churned_customers
    FROM pairs
    GROUP BY ALL
)
