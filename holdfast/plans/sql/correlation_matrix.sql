WITH measures (name) AS (
    VALUES ('age'), ('balance'), ('credit_score'), ('estimated_salary'), ('num_of_products'),
        ('tenure')
), matrix AS (
    SELECT unnest(['all', 'churned', 'retained']) AS population, a.name AS column_a,
        b.name AS column_b
    FROM measures a JOIN measures b ON a.name < b.name
), members AS (
    SELECT unnest(['all', CASE exited WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' END])
            AS population,
        MAP {'age': age::DOUBLE, 'balance': balance, 'credit_score': credit_score,
            'estimated_salary': estimated_salary, 'num_of_products': num_of_products,
            'tenure': tenure} AS measured
    FROM pairs
)
SELECT population, column_a, column_b,
    count(measured[column_a] + measured[column_b]) AS pair_count,
    round(nullif(corr(measured[column_a], measured[column_b]), 'NaN'), 4) AS correlation
FROM matrix LEFT JOIN members USING (population)
GROUP BY ALL
