WITH months AS (
    SELECT generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)
        AS starts
    FROM account_updates
), states AS (
    SELECT customer_id, changed_at, update_id,
        NOT is_delete AND exited IS DISTINCT FROM 1 AS is_open
    FROM account_updates
    UNION ALL
    SELECT customer_id, '-infinity'::TIMESTAMP, 0, bool_and(exited IS DISTINCT FROM 1)
    FROM accounts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), turns AS (
    SELECT month_start, customer_id,
        coalesce(arg_max(is_open, (changed_at, update_id))
            FILTER (changed_at < month_start), false) AS at_start,
        coalesce(arg_max(is_open, (changed_at, update_id))
            FILTER (changed_at < month_start + INTERVAL 1 MONTH), false) AS at_end
    FROM (SELECT *, unnest((SELECT starts FROM months))::DATE AS month_start FROM states)
    GROUP BY ALL
)
SELECT month_start, count(*) FILTER (at_start) AS open_at_start,
    count(*) FILTER (at_end AND NOT at_start) AS gained,
    count(*) FILTER (at_start AND NOT at_end) AS lost, count(*) FILTER (at_end) AS open_at_end,
    100 * lost / nullif(open_at_start, 0) AS churn_rate
FROM turns
GROUP BY month_start
