WITH instants AS (
    SELECT *,
        (is_delete, credit_score, tenure, balance, num_of_products, has_cr_card, is_active_member,
            exited) AS state
    FROM account_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
), boundaries AS (
    SELECT *
    FROM instants
    QUALIFY is_delete
        OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
    credit_score, tenure, balance, num_of_products, has_cr_card, is_active_member, exited
FROM boundaries
QUALIFY NOT is_delete
