SELECT * EXCLUDE (age_bracket) FROM customers
