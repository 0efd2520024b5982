WITH months AS (
    SELECT generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)
        AS starts
    FROM account_updates
), states AS (
    SELECT customer_id, changed_at, update_id, {
        'deposit': if(NOT is_delete AND exited IS DISTINCT FROM 1, coalesce(balance, 0), NULL),
        'deleted': is_delete} AS state
    FROM account_updates
    UNION ALL
    SELECT customer_id, '-infinity'::TIMESTAMP, 0, {
        'deposit': if(bool_and(exited IS DISTINCT FROM 1), coalesce(sum(balance), 0), NULL),
        'deleted': false}
    FROM accounts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), turns AS (
    -- The deposit of a customer who is not open is null.
    SELECT month_start, customer_id,
        arg_max(state, (changed_at, update_id)) FILTER (changed_at < month_start) AS a,
        arg_max(state, (changed_at, update_id))
            FILTER (changed_at < month_start + INTERVAL 1 MONTH) AS z
    FROM (SELECT *, unnest((SELECT starts FROM months))::DATE AS month_start FROM states)
    GROUP BY ALL
)
SELECT month_start, coalesce(sum(a.deposit), 0) AS opening,
    coalesce(sum(z.deposit) FILTER (a.deposit IS NULL), 0) AS gained,
    coalesce(sum(z.deposit - a.deposit) FILTER (z.deposit > a.deposit), 0) AS grown,
    coalesce(sum(a.deposit - z.deposit) FILTER (z.deposit < a.deposit), 0) AS shrunk,
    coalesce(sum(a.deposit) FILTER (z.deposit IS NULL AND NOT z.deleted), 0) AS lost_to_exits,
    coalesce(sum(a.deposit) FILTER (z.deleted), 0) AS lost_to_deletes,
    coalesce(sum(z.deposit), 0) AS closing
FROM turns
GROUP BY month_start
