SELECT customer_id, surname AS last_name, active_category
FROM pairs JOIN activity_labels ON is_active_member = active_id
WHERE ends_with(lower(surname), 'on')
