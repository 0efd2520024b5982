SELECT customer_id, geography_id, balance,
    dense_rank() OVER (ORDER BY balance DESC) AS bank_rank,
    dense_rank() OVER (PARTITION BY geography_id ORDER BY balance DESC) AS region_rank
FROM pairs
WHERE balance IS NOT NULL
