WITH members AS (
    SELECT customer_id, year(min(bank_doj))::INT AS joined_year
    FROM accounts LEFT JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING bool_and(exited IS DISTINCT FROM 1)
), months AS (
    SELECT generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)
        AS starts
    FROM account_updates SEMI JOIN members USING (customer_id)
), month_ends AS (
    SELECT joined_year, month_start, customer_id,
        coalesce(arg_max(NOT is_delete AND exited IS DISTINCT FROM 1, (changed_at, update_id))
            FILTER (changed_at < month_start + INTERVAL 1 MONTH), true) AS is_open
    FROM (SELECT *, unnest((SELECT starts FROM months))::DATE AS month_start FROM members)
        LEFT JOIN account_updates USING (customer_id)
    GROUP BY ALL
)
SELECT joined_year, month_start, count(*) AS cohort_size, count(*) FILTER (is_open) AS still_open,
    round(10000 * still_open / cohort_size) / 100 AS retention_rate
FROM month_ends
GROUP BY joined_year, month_start
