SELECT year(bank_doj)::INT AS year, count(DISTINCT customer_id) AS total_customer
FROM customers
GROUP BY ALL
