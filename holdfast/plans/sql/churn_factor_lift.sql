WITH levels AS (
    SELECT factor, factor_value, count(*) AS accounts, sum(exited)::BIGINT AS churned
    FROM (
        SELECT exited,
            unnest(['geography_id', 'gender_id', 'age_bracket', 'credit_band', 'tenure',
                'num_of_products', 'has_cr_card']) AS factor,
            unnest([geography_id::VARCHAR, gender_id::VARCHAR, age_bracket, credit_score_segment,
                tenure::VARCHAR, num_of_products::VARCHAR, has_cr_card::VARCHAR]) AS factor_value
        FROM pairs
        WHERE exited IN (0, 1)
    )
    GROUP BY ALL
), expectations AS (
    SELECT *, accounts * sum(churned) OVER whole / sum(accounts) OVER whole AS expected
    FROM levels
    WINDOW whole AS (PARTITION BY factor)
)
SELECT * EXCLUDE (expected), churned / nullif(expected, 0) AS lift,
    CASE WHEN count(*) OVER whole > 1 THEN sqrt(
        sum((churned - expected) ^ 2 / nullif(expected, 0)
            + (churned - expected) ^ 2 / nullif(accounts - expected, 0)) OVER whole
        / sum(accounts) OVER whole) END AS cramers_v
FROM expectations
WINDOW whole AS (PARTITION BY factor)
