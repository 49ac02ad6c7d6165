WITH current_types AS (
    SELECT * FROM vehicle_types
    QUALIFY row_number() OVER (PARTITION BY vehicle_type_id ORDER BY load_batch DESC) = 1
), selected AS (
    SELECT image_id FROM flow_facts ORDER BY timestamp DESC, event_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY f.count DESC, f.vehicle_type_id, f.load_batch DESC)::INTEGER AS rank,
       v.vehicle_type_name, f.count
FROM flow_facts f
JOIN selected s ON f.image_id = s.image_id
JOIN current_types v ON f.vehicle_type_id = v.vehicle_type_id
