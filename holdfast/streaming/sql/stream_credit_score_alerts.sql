SELECT update_id, customer_id, changed_at, lag(credit_score) OVER timeline AS previous_score,
    credit_score, lag(credit_score_segment) OVER timeline AS from_band,
    credit_score_segment AS to_band
FROM account_updates
WHERE NOT is_delete AND credit_score IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at, update_id)
QUALIFY credit_position > lag(credit_position) OVER timeline
