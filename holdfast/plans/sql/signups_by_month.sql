SELECT month(bank_doj)::INT AS month, count(DISTINCT customer_id) AS total_customer
FROM customers
GROUP BY ALL
