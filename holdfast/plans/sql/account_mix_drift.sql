WITH both_tables AS (
    SELECT *, false AS is_current FROM accounts
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM accounts ANTI JOIN account_updates USING (customer_id)
    UNION ALL BY NAME
    SELECT *, true AS is_current
    FROM account_updates
    QUALIFY NOT is_delete AND row_number()
        OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), levels AS (
    SELECT is_current,
        unnest(['credit_score', 'balance', 'num_of_products', 'has_cr_card', 'is_active_member'])
            AS measure,
        unnest([credit_score_segment,
            CASE WHEN balance > 200000 THEN 'Very High' WHEN balance > 150000 THEN 'High'
                WHEN balance > 100000 THEN 'Medium' WHEN balance > 50000 THEN 'Low'
                WHEN balance >= 0 THEN 'Very Low' ELSE 'Unknown' END,
            num_of_products::VARCHAR, has_cr_card::VARCHAR, is_active_member::VARCHAR]) AS level
    FROM both_tables
), counts AS (
    SELECT measure, level, count(*) FILTER (NOT is_current) AS opening_accounts,
        count(*) FILTER (is_current) AS current_accounts
    FROM levels
    GROUP BY ALL
), shares AS (
    SELECT *, (opening_accounts + 0.5) / sum(opening_accounts + 0.5) OVER whole AS p,
        (current_accounts + 0.5) / sum(current_accounts + 0.5) OVER whole AS q
    FROM counts
    WINDOW whole AS (PARTITION BY measure)
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY measure) AS stability_index
FROM shares
