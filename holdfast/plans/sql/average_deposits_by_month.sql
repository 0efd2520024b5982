WITH months AS (
    SELECT generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)
        AS starts
    FROM account_updates
), holdings AS (
    SELECT customer_id, changed_at, update_id, if(is_delete OR exited = 1, 0, balance) AS held
    FROM account_updates
    UNION ALL
    SELECT customer_id, '-infinity'::TIMESTAMP, 0, sum(if(exited = 1, 0, balance))
    FROM accounts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), spans AS (
    SELECT coalesce(held, 0) AS held, changed_at AS since,
        lead(changed_at, 1, 'infinity')
            OVER (PARTITION BY customer_id ORDER BY changed_at, update_id) AS until
    FROM holdings
), spans_by_month AS (
    SELECT *, month_begins + INTERVAL 1 MONTH AS month_ends
    FROM (SELECT *, unnest((SELECT starts FROM months)) AS month_begins FROM spans)
)
SELECT month_begins::DATE AS month_start,
    sum(if(until >= month_ends, held, 0))::DOUBLE AS closing_deposits,
    sum(held * (epoch_us(least(until, month_ends)) - epoch_us(greatest(since, month_begins))))
        / (epoch_us(month_ends) - epoch_us(month_begins)) AS average_deposits
FROM spans_by_month
WHERE since < month_ends AND until > month_begins
GROUP BY month_begins, month_ends
