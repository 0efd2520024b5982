-- Of equally common values, mode keeps the first that it meets.
SELECT customer_id, mode(surname ORDER BY surname) AS surname, mode(age ORDER BY age) AS age,
    mode(gender_id ORDER BY gender_id) AS gender_id,
    mode(estimated_salary ORDER BY estimated_salary) AS estimated_salary,
    mode(geography_id ORDER BY geography_id) AS geography_id,
    mode(bank_doj ORDER BY bank_doj) AS bank_doj, count(*) AS row_count
FROM customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
