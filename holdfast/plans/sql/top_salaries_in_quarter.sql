SELECT customer_id, surname, estimated_salary AS highest_salary
FROM customers
WHERE month(bank_doj) >= 10
ORDER BY estimated_salary DESC NULLS LAST, customer_id NULLS FIRST, surname NULLS FIRST
LIMIT 5
