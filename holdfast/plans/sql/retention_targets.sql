SELECT geography_id, age_bracket,
    (row_number() OVER (PARTITION BY geography_id, age_bracket
        ORDER BY max(pairs.balance) DESC, customer_id))::INT AS target_rank,
    customer_id, max(pairs.balance) AS balance
FROM pairs ANTI JOIN (SELECT customer_id FROM accounts WHERE exited = 1) USING (customer_id)
WHERE exited = 0 AND is_active_member = 0 AND pairs.balance > 0
GROUP BY geography_id, age_bracket, customer_id
QUALIFY target_rank <= 10
