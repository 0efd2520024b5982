WITH editions AS (
    SELECT DISTINCT date_trunc('month', sent_at)::DATE AS edition_month FROM account_updates
), last_seen AS (
    SELECT *
    FROM editions JOIN account_updates ON date_trunc('month', sent_at) <= edition_month
    QUALIFY row_number()
        OVER (PARTITION BY edition_month, customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), opening AS (
    SELECT *, unnest((SELECT list(edition_month) FROM editions)) AS edition_month FROM accounts
)
SELECT edition_month, credit_score_segment, count(*) AS accounts,
    round(10000 * sum(exited) / count(*)) / 100 AS exit_rate
FROM (
    SELECT * FROM last_seen WHERE NOT is_delete
    UNION ALL BY NAME
    SELECT * FROM opening ANTI JOIN last_seen USING (edition_month, customer_id)
)
GROUP BY ALL
