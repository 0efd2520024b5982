WITH quartiles AS (
    SELECT geography_id AS region,
        quantile_cont(balance::DECIMAL(30, 4), 0.25) AS q1,
        quantile_cont(balance::DECIMAL(30, 4), 0.75) AS q3
    FROM pairs
    GROUP BY ALL
), fences AS (
    SELECT region, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles
)
SELECT customer_id, geography_id, balance, exited, if(balance < low, 'low', 'high') AS side,
    low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence
FROM pairs JOIN fences ON geography_id IS NOT DISTINCT FROM region
WHERE balance < low OR balance > high
