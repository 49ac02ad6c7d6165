SELECT DISTINCT event_id, timestamp, camera_id, vehicle_type_id, count, congestion_level, image_id, inference_time_ms, load_batch
FROM flow_facts
QUALIFY load_batch = max(load_batch) OVER (PARTITION BY event_id)
