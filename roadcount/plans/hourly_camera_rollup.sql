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
), classes AS (
    SELECT event_id,
           sum(CASE WHEN vehicle_type_id = 1 THEN count ELSE 0 END) AS car,
           sum(CASE WHEN vehicle_type_id = 2 THEN count ELSE 0 END) AS motorcycle,
           sum(CASE WHEN vehicle_type_id = 3 THEN count ELSE 0 END) AS bus,
           sum(CASE WHEN vehicle_type_id = 4 THEN count ELSE 0 END) AS truck,
           sum(CASE WHEN vehicle_type_id = 5 THEN count ELSE 0 END) AS pedestrian
    FROM current_facts GROUP BY event_id
)
SELECT fr.camera_id, date_trunc('hour', fr.timestamp) AS hour_start, count(*)::BIGINT AS frames,
       sum(c.car)::BIGINT AS car, sum(c.motorcycle)::BIGINT AS motorcycle, sum(c.bus)::BIGINT AS bus,
       sum(c.truck)::BIGINT AS truck, sum(c.pedestrian)::BIGINT AS pedestrian,
       sum(fr.total)::BIGINT AS vehicles, count_if(fr.congestion_level = 'High')::BIGINT AS high_frames,
       avg(fr.inference_time_ms)::DOUBLE AS avg_inference
FROM current_frames fr JOIN classes c USING (event_id)
GROUP BY fr.camera_id, date_trunc('hour', fr.timestamp)
