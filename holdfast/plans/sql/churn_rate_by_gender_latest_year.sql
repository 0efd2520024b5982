SELECT gender_category, round(100000000 * sum(exited) / count(*)) / 1000000 AS churn_rate
FROM pairs JOIN gender USING (gender_id)
WHERE bank_doj >= (SELECT date_trunc('year', max(bank_doj)) FROM customers)
GROUP BY ALL
