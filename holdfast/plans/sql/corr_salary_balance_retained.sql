SELECT round(nullif(corr(estimated_salary, balance), 'NaN'), 4)
    AS correlation_not_churned_customers
FROM pairs
WHERE exited = 0
