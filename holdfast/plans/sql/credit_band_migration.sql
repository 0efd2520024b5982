WITH quarter_ends AS (
    SELECT *, date_trunc('quarter', changed_at)::DATE AS quarter_start
    FROM account_updates
    WHERE NOT is_delete AND credit_score IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, quarter_start ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT later.quarter_start, coalesce(earlier.credit_score_segment, 'New') AS from_band,
    later.credit_score_segment AS to_band, count(*) AS customers,
    count(*) FILTER (later.exited = 1) AS exited_customers
FROM quarter_ends later ASOF LEFT JOIN quarter_ends earlier
    ON later.customer_id = earlier.customer_id AND later.quarter_start > earlier.quarter_start
GROUP BY ALL
