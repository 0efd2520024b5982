SELECT balance_range, life_stage AS age_bucket, count(DISTINCT customer_id) AS number_of_customers
FROM segmented_pairs
GROUP BY ALL
