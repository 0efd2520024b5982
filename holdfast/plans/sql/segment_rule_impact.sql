SELECT balance_range AS old_balance_range, life_stage AS old_life_stage,
    CASE WHEN balance > 200000 THEN 'Very High' WHEN balance > 150000 THEN 'High'
        WHEN balance > 100000 THEN 'Medium' WHEN balance > 50000 THEN 'Low'
        WHEN balance >= 0 THEN 'Very Low' ELSE 'Unknown' END AS new_balance_range,
    CASE WHEN age BETWEEN 18 AND 40 THEN 'Adult' WHEN age BETWEEN 41 AND 60 THEN 'Middle aged'
        ELSE 'Old' END AS new_life_stage,
    count(*) AS accounts, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (exited = 1) AS churned_customers,
    sum(balance) AS total_balance
FROM segmented_pairs
GROUP BY ALL
