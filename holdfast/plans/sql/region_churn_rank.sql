SELECT *,
    (dense_rank() OVER (ORDER BY churned_customers DESC, avg_balance DESC NULLS LAST))::INT
        AS location_rank
FROM (
    SELECT geography_location, count(DISTINCT customer_id) AS churned_customers,
        round(sum(balance) * 100 / count(balance)) / 100 AS avg_balance
    FROM pairs JOIN geographies USING (geography_id)
    WHERE exited = 1
    GROUP BY ALL
)
