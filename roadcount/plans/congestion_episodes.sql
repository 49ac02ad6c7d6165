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
), high AS (
    SELECT camera_id, timestamp, event_id, total,
           lag(timestamp) OVER (PARTITION BY camera_id ORDER BY timestamp, event_id) AS prev
    FROM current_frames WHERE congestion_level = 'High'
), marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp - prev) > 900000000::BIGINT THEN 1 ELSE 0 END)
              OVER (PARTITION BY camera_id ORDER BY timestamp, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM high
)
SELECT camera_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, count(*)::BIGINT AS frames,
       sum(total)::BIGINT AS vehicles
FROM marked GROUP BY camera_id, episode
