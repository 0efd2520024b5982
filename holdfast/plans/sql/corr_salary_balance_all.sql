SELECT round(nullif(corr(estimated_salary, balance), 'NaN'), 4) AS correlation_all_customers
FROM pairs
