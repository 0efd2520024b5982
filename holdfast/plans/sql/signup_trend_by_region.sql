WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(bank_doj)), max(bank_doj),
        INTERVAL 1 MONTH))::DATE AS month_start
    FROM customers
), counts AS (
    SELECT geography_id, date_trunc('month', bank_doj)::DATE AS month_start,
        count(DISTINCT customer_id) AS joined
    FROM customers
    GROUP BY ALL
), grid AS (
    SELECT geography_id, month_start, coalesce(joined, 0) AS signups
    FROM (
        SELECT geography_id, unnest((SELECT list(month_start) FROM months)) AS month_start
        FROM geographies
    ) LEFT JOIN counts USING (geography_id, month_start)
)
SELECT *, (sum(signups) OVER by_month)::BIGINT AS running_signups,
    CASE WHEN row_number() OVER by_month >= 12
        THEN avg(signups) OVER (by_month ROWS 11 PRECEDING) END AS mean_12_months,
    100 * (signups / nullif(lag(signups, 12) OVER by_month, 0) - 1) AS growth_pct
FROM grid
WINDOW by_month AS (PARTITION BY geography_id ORDER BY month_start)
