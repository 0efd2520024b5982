SELECT geography_location, sum(is_active_member)::BIGINT AS total_active_customer
FROM pairs JOIN geographies USING (geography_id)
WHERE tenure > 5
GROUP BY ALL
