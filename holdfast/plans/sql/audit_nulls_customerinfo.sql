SELECT * EXCLUDE (joined) REPLACE (joined AS bank_doj)
FROM dated_customers
WHERE list_count([customer_id, length(surname), age, gender_id, estimated_salary, geography_id,
    year(joined)]) < 7
