WITH in_force AS (
    SELECT *
    FROM account_updates
    WHERE changed_at < (SELECT date_trunc('month', max(changed_at)) FROM account_feed)
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card, is_active_member,
    exited
FROM (
    SELECT * FROM accounts ANTI JOIN in_force USING (customer_id)
    UNION ALL BY NAME
    SELECT * FROM in_force WHERE NOT is_delete
)
