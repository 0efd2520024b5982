WITH exits AS (
    SELECT changed_at, min(changed_at) FILTER (exited = 0) OVER later AS returned_at
    FROM account_updates
        LEFT JOIN (SELECT DISTINCT customer_id, 1 AS had_exited FROM churn WHERE exited = 1)
            USING (customer_id)
    WHERE NOT is_delete AND exited IN (0, 1)
    WINDOW later AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
    QUALIFY exited = 1 AND coalesce(lead(exited) OVER later, had_exited) IS DISTINCT FROM 1
)
SELECT date_trunc('month', changed_at)::DATE AS month_start, count(*) AS exits,
    count(*) FILTER (returned_at <= changed_at + INTERVAL 30 DAY) AS returned_in_30_days,
    count(*) FILTER (returned_at <= changed_at + INTERVAL 90 DAY) AS returned_in_90_days,
    count(returned_at) AS returned,
    round(10000 * count(returned_at) / count(*)) / 100 AS winback_rate
FROM exits
GROUP BY ALL
