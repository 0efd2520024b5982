WITH moves AS (
    SELECT *
    FROM customer_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
), base AS (
    SELECT customer_id, min(geography_id) AS geography_id FROM customers GROUP BY ALL
)
SELECT u.update_id, u.customer_id, u.changed_at, u.exited,
    CASE WHEN moves.is_delete THEN NULL WHEN NOT moves.is_delete THEN moves.geography_id
        ELSE base.geography_id END AS geography_id,
    CASE WHEN moves.is_delete THEN 'deleted' WHEN NOT moves.is_delete THEN 'update'
        WHEN base.customer_id IS NOT NULL THEN 'base' ELSE 'none' END AS region_source
FROM account_updates u
    ASOF LEFT JOIN moves ON u.customer_id = moves.customer_id AND u.changed_at >= moves.changed_at
    LEFT JOIN base ON u.customer_id = base.customer_id
