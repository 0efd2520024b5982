SELECT 'customerinfo' AS table_name, customer_id, count(*) AS row_count,
    count(DISTINCT customerinfo) AS distinct_rows,
    concat_ws(',',
        if(count(DISTINCT [surname]) > 1, 'surname', NULL),
        if(count(DISTINCT [age]) > 1, 'age', NULL),
        if(count(DISTINCT [gender_id]) > 1, 'gender_id', NULL),
        if(count(DISTINCT [estimated_salary]) > 1, 'estimated_salary', NULL),
        if(count(DISTINCT [geography_id]) > 1, 'geography_id', NULL),
        if(count(DISTINCT [bank_doj]) > 1, 'bank_doj', NULL)) AS conflicting_columns
FROM customerinfo
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
UNION ALL
SELECT 'churn', customer_id, count(*), count(DISTINCT churn),
    concat_ws(',',
        if(count(DISTINCT [credit_score]) > 1, 'credit_score', NULL),
        if(count(DISTINCT [tenure]) > 1, 'tenure', NULL),
        if(count(DISTINCT [balance]) > 1, 'balance', NULL),
        if(count(DISTINCT [num_of_products]) > 1, 'num_of_products', NULL),
        if(count(DISTINCT [has_cr_card]) > 1, 'has_cr_card', NULL),
        if(count(DISTINCT [is_active_member]) > 1, 'is_active_member', NULL),
        if(count(DISTINCT [exited]) > 1, 'exited', NULL))
FROM churn
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
