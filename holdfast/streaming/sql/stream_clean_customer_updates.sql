SELECT * EXCLUDE (raw_date), raw_date IS NOT NULL AND bank_doj IS NULL AS bad_date
FROM customer_updates
