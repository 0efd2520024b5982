WITH means AS (
    SELECT geography_location, gender_category AS gender,
        sum(estimated_salary) * 100 / count(estimated_salary) AS cents
    FROM customers JOIN geographies USING (geography_id) JOIN gender USING (gender_id)
    GROUP BY ALL
)
SELECT geography_location, gender, round(cents) / 100 AS avg_income,
    (dense_rank() OVER (PARTITION BY geography_location ORDER BY cents DESC NULLS LAST))::INT
        AS gender_rank
FROM means
