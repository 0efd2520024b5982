SELECT customer_id, credit_score, tenure, balance, num_of_products, has_cr_card, is_active_member,
    exited, update_id AS last_update_id
FROM (
    SELECT * FROM accounts ANTI JOIN account_updates USING (customer_id)
    UNION ALL BY NAME
    SELECT *
    FROM account_updates
    QUALIFY NOT is_delete AND row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
