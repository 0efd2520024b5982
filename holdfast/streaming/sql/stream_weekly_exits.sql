SELECT week_start, credit_score_segment, count(*) AS exit_updates,
    count(DISTINCT customer_id) AS exited_customers
FROM (SELECT *, changed_at::DATE - unnest(range(7))::INT AS week_start FROM account_updates)
WHERE exited = 1 AND NOT is_delete
GROUP BY ALL
