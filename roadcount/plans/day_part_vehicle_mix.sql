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
), parts AS (
    SELECT CASE WHEN hour(timestamp) BETWEEN 7 AND 9 OR hour(timestamp) BETWEEN 17 AND 19 THEN 'peak'
                WHEN hour(timestamp) >= 22 OR hour(timestamp) <= 5 THEN 'night' ELSE 'normal' END AS day_part,
           vehicle_type_id, count
    FROM current_facts
), mix AS (
    SELECT day_part, vehicle_type_id, sum(count)::BIGINT AS total_count FROM parts GROUP BY ALL
)
SELECT day_part, vehicle_type_id, total_count,
       CASE WHEN sum(total_count) OVER (PARTITION BY day_part) = 0 THEN NULL
            ELSE total_count / sum(total_count) OVER (PARTITION BY day_part) END::DOUBLE AS share
FROM mix
