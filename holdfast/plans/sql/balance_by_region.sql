SELECT geography_id, geography_location, sum(balance)::DOUBLE AS total_balance,
    round(sum(balance) * 100 / nullif(count(balance), 0)) / 100 AS average_balance,
    max(balance)::DOUBLE AS max_balance, min(balance)::DOUBLE AS min_balance
FROM customers JOIN geographies USING (geography_id) LEFT JOIN accounts USING (customer_id)
GROUP BY ALL
