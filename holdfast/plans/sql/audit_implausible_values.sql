SELECT 'customerinfo' AS table_name, customer_id, 'age' AS column_name, age::DOUBLE AS value
FROM customerinfo WHERE age NOT BETWEEN 18 AND 110
UNION ALL
SELECT 'customerinfo', customer_id, 'estimated_salary', estimated_salary
FROM customerinfo WHERE estimated_salary NOT BETWEEN 1 AND 100000000
UNION ALL
SELECT 'churn', customer_id, 'credit_score', credit_score
FROM churn WHERE credit_score NOT BETWEEN 300 AND 850
UNION ALL
SELECT 'churn', customer_id, 'tenure', tenure
FROM churn WHERE tenure NOT BETWEEN 0 AND 92
UNION ALL
SELECT 'churn', customer_id, 'num_of_products', num_of_products
FROM churn WHERE num_of_products NOT BETWEEN 1 AND 4
