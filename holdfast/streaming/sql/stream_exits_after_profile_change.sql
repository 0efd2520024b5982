SELECT exits.update_id AS exit_update_id, changes.update_id AS profile_update_id, customer_id,
    exits.changed_at AS exited_at, changes.changed_at AS profile_changed_at, geography_id
FROM account_updates exits JOIN customer_updates changes USING (customer_id)
WHERE exited = 1 AND NOT exits.is_delete AND NOT changes.is_delete
    AND changes.changed_at BETWEEN exits.changed_at - INTERVAL 30 DAY AND exits.changed_at
