SELECT round(nullif(corr(estimated_salary, credit_score), 'NaN'), 4)
    AS correlation_salary_credit_score
FROM pairs
