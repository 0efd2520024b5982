SELECT source_column, missing_value, count(*) AS row_count
FROM (
    SELECT 'churn.customer_id' AS source_column, customer_id AS missing_value
    FROM churn ANTI JOIN customerinfo USING (customer_id)
    UNION ALL
    SELECT 'customerinfo.customer_id', customer_id
    FROM customerinfo ANTI JOIN churn USING (customer_id)
    UNION ALL
    SELECT 'customerinfo.geography_id', geography_id
    FROM customerinfo ANTI JOIN geographies USING (geography_id)
    UNION ALL
    SELECT 'customerinfo.gender_id', gender_id FROM customerinfo ANTI JOIN gender USING (gender_id)
    UNION ALL
    SELECT 'churn.has_cr_card', has_cr_card
    FROM churn ANTI JOIN creditcard ON has_cr_card = credit_id
    UNION ALL
    SELECT 'churn.exited', exited FROM churn ANTI JOIN exitcustomer ON exited = exit_id
    UNION ALL
    SELECT 'churn.is_active_member', is_active_member
    FROM churn ANTI JOIN activity_labels ON is_active_member = active_id
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
