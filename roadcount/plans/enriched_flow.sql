WITH current_cameras AS (
    SELECT * FROM camera_registry
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY load_batch DESC) = 1
), current_types AS (
    SELECT * FROM vehicle_types
    QUALIFY row_number() OVER (PARTITION BY vehicle_type_id ORDER BY load_batch DESC) = 1
)
SELECT f.event_id, f.timestamp, f.camera_id, c.location, f.vehicle_type_id, v.vehicle_type_name,
       f.count, f.congestion_level, f.image_id, f.inference_time_ms, f.load_batch
FROM flow_facts f
JOIN current_cameras c ON f.camera_id = c.camera_id
JOIN current_types v ON f.vehicle_type_id = v.vehicle_type_id
