SELECT exit_category,
    round(10000 * sum(credit_score) / count(credit_score)) / 10000 AS avg_credit_score
FROM accounts JOIN exitcustomer ON exited = exit_id
GROUP BY ALL
