SELECT num_of_products, round(sum(balance) * 100 / count(balance)) / 100 AS avg_balance,
    count(DISTINCT customer_id) AS num_customers
FROM accounts
WHERE exited = 1
GROUP BY ALL
