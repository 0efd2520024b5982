SELECT customer_id, surname, age, estimated_salary, bank_doj, credit_score, tenure, balance,
    num_of_products, geography_location, gender_category, category AS card_category,
    active_category, exit_category, if(bank_doj IS NULL, NULL, cohort) AS cohort_size
FROM (
    SELECT *, count(customer_id) OVER (PARTITION BY date_trunc('month', bank_doj)) AS cohort
    FROM customers
)
    LEFT JOIN accounts USING (customer_id)
    LEFT JOIN geographies USING (geography_id)
    LEFT JOIN gender USING (gender_id)
    LEFT JOIN creditcard ON has_cr_card = credit_id
    LEFT JOIN activity_labels ON is_active_member = active_id
    LEFT JOIN exitcustomer ON exited = exit_id
