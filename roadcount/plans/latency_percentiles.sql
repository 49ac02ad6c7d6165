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
), ranked AS (
    SELECT camera_id, inference_time_ms,
           row_number() OVER (PARTITION BY camera_id ORDER BY inference_time_ms) AS r,
           count(*) OVER (PARTITION BY camera_id) AS n
    FROM current_frames
)
SELECT camera_id, max(n)::BIGINT AS frames,
       min(inference_time_ms) FILTER (WHERE r * 100 >= n * 50)::BIGINT AS p50,
       min(inference_time_ms) FILTER (WHERE r * 100 >= n * 95)::BIGINT AS p95,
       max(inference_time_ms)::BIGINT AS max_ms
FROM ranked GROUP BY camera_id
