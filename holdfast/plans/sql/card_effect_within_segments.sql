SELECT geography_id, sum(n)::BIGINT AS accounts,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (
    SELECT geography_id, age, gender_id, num_of_products, count(*) AS n,
        sum(has_cr_card * exited) AS a, sum(has_cr_card * (1 - exited)) AS b,
        sum((1 - has_cr_card) * exited) AS c, sum((1 - has_cr_card) * (1 - exited)) AS d
    FROM pairs
    WHERE has_cr_card IN (0, 1) AND exited IN (0, 1)
    GROUP BY ALL
)
GROUP BY ALL
