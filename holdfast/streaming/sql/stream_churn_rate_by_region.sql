SELECT geography_id, geography_location, count(*) AS accounts,
    count(*) FILTER (exited = 1) AS churned,
    round(10000 * count(*) FILTER (exited = 1) / count(*)) / 100 AS churn_rate,
    sum(balance)::DOUBLE AS total_balance
FROM pairs JOIN geographies USING (geography_id)
GROUP BY ALL
