SELECT customer_id, credit_score_segment, credit_position, age_bracket, balance_range, life_stage
FROM segmented_pairs
