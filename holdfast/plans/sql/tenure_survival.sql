WITH known AS (
    SELECT * FROM accounts WHERE tenure >= 0 AND exited IN (0, 1)
), years AS (
    SELECT credit_score_segment, year.tenure, count(*) AS at_risk,
        count(*) FILTER (known.tenure = year.tenure AND exited = 1) AS exits
    FROM (SELECT DISTINCT credit_score_segment, tenure FROM known) AS year
        JOIN known USING (credit_score_segment)
    WHERE known.tenure >= year.tenure
    GROUP BY ALL
)
SELECT *,
    product(1 - exits / at_risk) OVER (PARTITION BY credit_score_segment ORDER BY tenure)
        AS survival
FROM years
