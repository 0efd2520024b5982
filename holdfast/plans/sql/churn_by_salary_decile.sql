SELECT decile::INT AS decile, count(*) AS accounts, count(*) FILTER (exited = 1) AS churned,
    min(estimated_salary) AS min_salary, max(estimated_salary) AS max_salary,
    round(10000 * count(*) FILTER (exited = 1) / count(*)) / 100 AS churn_rate,
    round(sum(balance) * 100 / count(balance)) / 100 AS avg_balance
FROM (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY estimated_salary) - 1) // count(*) OVER () AS decile
    FROM pairs
    WHERE estimated_salary IS NOT NULL
)
GROUP BY ALL
