WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM customers WHERE customer_id = accounts.customer_id) AS listed,
        (SELECT count(*) FROM customers JOIN geographies USING (geography_id)
            WHERE customer_id = accounts.customer_id) AS reported
    FROM accounts
)
SELECT
    CASE WHEN reported > 1 THEN 'counted_repeatedly' WHEN reported = 1 THEN 'counted_once'
        WHEN listed > 0 THEN 'unknown_region' WHEN customer_id IS NOT NULL THEN 'unknown_customer'
        ELSE 'no_id' END AS fate,
    count(*) AS account_rows, sum(counted.balance)::DOUBLE AS balance,
    sum(counted.balance * reported)::DOUBLE AS reported_balance
FROM counted
GROUP BY fate
