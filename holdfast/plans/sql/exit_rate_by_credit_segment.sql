SELECT credit_score_segment, credit_score_range,
    round(10000 * sum(exited) / count(*)) / 100 AS exit_rate
FROM accounts
GROUP BY ALL
