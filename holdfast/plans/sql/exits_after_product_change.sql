WITH opening AS (
    SELECT customer_id, min(num_of_products) AS opening_products
    FROM churn
    GROUP BY customer_id
    HAVING count(DISTINCT num_of_products) = 1
), steps AS (
    SELECT exited, num_of_products AS to_products,
        coalesce(lead(num_of_products IGNORE NULLS) OVER later, opening_products) AS from_products,
        min(changed_at) FILTER (exited = 1) OVER later <= changed_at + INTERVAL 90 DAY AS followed,
        changed_at + INTERVAL 90 DAY > (SELECT max(changed_at) FROM account_feed) AS recent
    FROM account_updates LEFT JOIN opening USING (customer_id)
    WHERE NOT is_delete
    WINDOW later AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
)
SELECT from_products, to_products, count(*) FILTER (NOT recent) AS changes,
    count(*) FILTER (followed AND NOT recent) AS followed_by_exit,
    round(10000 * followed_by_exit / nullif(changes, 0)) / 100 AS exit_rate,
    count(*) FILTER (recent) AS recent_changes
FROM steps
WHERE from_products <> to_products AND exited IS DISTINCT FROM 1
GROUP BY from_products, to_products
