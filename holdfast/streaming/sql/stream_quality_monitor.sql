SELECT sent_at::DATE AS sent_day, count(*) AS row_count,
    count(*) - count(DISTINCT update_id) AS repeated_rows,
    count(*) FILTER (sent_at > changed_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (NOT is_delete AND list_count([customer_id, credit_score, tenure, balance,
        num_of_products, has_cr_card, is_active_member, exited]) < 8) AS null_rows,
    count(*) FILTER (NOT is_delete AND exited = 1 AND is_active_member = 1) AS exited_active_rows
FROM account_feed
GROUP BY ALL
