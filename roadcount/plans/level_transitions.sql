WITH current_facts AS (
    SELECT DISTINCT event_id, timestamp, camera_id, vehicle_type_id, count, congestion_level, image_id, inference_time_ms, load_batch
    FROM flow_facts
    QUALIFY load_batch = max(load_batch) OVER (PARTITION BY event_id)
), current_frames AS (
    SELECT event_id, min(image_id) AS image_id, min(camera_id) AS camera_id, min(timestamp) AS timestamp,
           sum(count)::BIGINT AS total,
           CASE WHEN sum(count) >= 45 THEN 'High' WHEN sum(count) >= 15 THEN 'Medium' ELSE 'Low' END AS congestion_level,
           max(inference_time_ms) AS inference_time_ms, max(load_batch) AS load_batch
    FROM current_facts
    GROUP BY event_id
), ordered AS (
    SELECT camera_id, congestion_level,
           lag(congestion_level) OVER (PARTITION BY camera_id ORDER BY timestamp, event_id) AS prev
    FROM current_frames
)
SELECT camera_id, prev AS from_level, congestion_level AS to_level, count(*)::BIGINT AS transitions
FROM ordered WHERE prev IS NOT NULL AND prev <> congestion_level
GROUP BY ALL
