WITH peaks AS (
    SELECT *,
        max(balance) OVER (PARTITION BY customer_id ORDER BY changed_at
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
            AS peak_balance
    FROM account_updates
    WHERE NOT is_delete
)
SELECT update_id, customer_id, changed_at, balance, peak_balance,
    EXISTS (
        FROM account_updates later
        WHERE later.customer_id = peaks.customer_id AND later.exited = 1 AND NOT later.is_delete
            AND later.changed_at > peaks.changed_at
            AND later.changed_at <= peaks.changed_at + INTERVAL 90 DAY
    ) AS exit_followed
FROM peaks
WHERE exited = 0 AND peak_balance > 0 AND balance::DECIMAL(20, 2) * 2 <= peak_balance
