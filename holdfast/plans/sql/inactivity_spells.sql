WITH states AS (
    SELECT *,
        CASE WHEN is_delete THEN 'deleted' WHEN exited = 1 THEN 'exited'
            WHEN is_active_member = 1 THEN 'active' WHEN is_active_member = 0 THEN 'inactive'
        END AS state
    FROM account_updates
), numbered AS (
    SELECT *, row_number() OVER timeline AS place,
        count(*) FILTER (state <> 'inactive') OVER timeline AS spell
    FROM states
    WHERE state IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at, update_id)
), spells AS (
    SELECT customer_id, arg_min(update_id, place) AS first_update_id,
        min(changed_at) AS started_at, count(*) AS update_count, max(place) + 1 AS place
    FROM numbered
    WHERE state = 'inactive'
    GROUP BY customer_id, spell
)
SELECT first_update_id, customer_id, started_at, changed_at AS ended_at, update_count,
    coalesce(state, 'open') AS outcome
FROM spells LEFT JOIN numbered USING (customer_id, place)
