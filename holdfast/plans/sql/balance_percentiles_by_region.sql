SELECT geography_id, count(*) AS accounts, count(*) FILTER (balance = 0) AS zero_accounts,
    quantile_cont(balance::DECIMAL(30, 8), 0.25)::DECIMAL(30, 4)::DOUBLE AS p25,
    quantile_cont(balance::DECIMAL(30, 8), 0.50)::DECIMAL(30, 4)::DOUBLE AS p50,
    quantile_cont(balance::DECIMAL(30, 8), 0.75)::DECIMAL(30, 4)::DOUBLE AS p75,
    quantile_cont(balance::DECIMAL(30, 8), 0.99)::DECIMAL(30, 4)::DOUBLE AS p99
FROM pairs
WHERE balance IS NOT NULL
GROUP BY ALL
