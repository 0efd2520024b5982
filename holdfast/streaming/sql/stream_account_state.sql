SELECT customer_id, changed_at, credit_score, tenure, balance, num_of_products, has_cr_card,
    is_active_member, exited, count(*) OVER (PARTITION BY customer_id) AS update_count
FROM account_updates
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
