SELECT age_bracket AS age_bucket, count(*) AS credit_card_count,
    count(DISTINCT customer_id) AS total_customers,
    round(avg(count(*)) OVER (), 4) AS avg_credit_card
FROM pairs
WHERE has_cr_card = 1
GROUP BY age_bracket
QUALIFY count(*) < avg(count(*)) OVER ()
