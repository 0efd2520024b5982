SELECT exited, exit_category, count(DISTINCT customer_id) AS total_customer
FROM accounts LEFT JOIN exitcustomer ON exited = exit_id
GROUP BY ALL
