SELECT num_of_products, count(customer_id) AS num_customers
FROM (SELECT DISTINCT customer_id, num_of_products FROM accounts WHERE exited = 1)
GROUP BY ALL
ORDER BY num_customers DESC, num_of_products NULLS FIRST
LIMIT 1
