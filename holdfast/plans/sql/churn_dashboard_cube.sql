SELECT grouping(geography_id, gender_id, age_bracket, credit_score_segment)::INT AS rolled_up,
    geography_id, gender_id, age_bracket, credit_score_segment,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (exited = 1) AS churned_customers,
    100 * count(DISTINCT customer_id) FILTER (exited = 1) / count(DISTINCT customer_id)
        AS churn_rate,
    sum(balance)::DOUBLE AS total_balance
FROM pairs
GROUP BY CUBE (geography_id, gender_id, age_bracket, credit_score_segment)
HAVING count(*) > 0
