SELECT event_id, timestamp, camera_id, vehicle_type_id, count, congestion_level, image_id, inference_time_ms, load_batch
FROM flow_facts
WHERE timestamp::DATE >= (SELECT max(timestamp::DATE) FROM flow_facts) - INTERVAL 13 DAY
