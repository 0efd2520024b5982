SELECT * EXCLUDE (credit_position, credit_score_segment, credit_score_range)
FROM accounts
WHERE list_count([customer_id, credit_score, tenure, balance, num_of_products, has_cr_card,
    is_active_member, exited]) < 8
