SELECT * EXCLUDE (credit_position, credit_score_segment, credit_score_range) FROM accounts
