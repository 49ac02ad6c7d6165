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
), hourly AS (
    SELECT camera_id, timestamp::DATE AS day, hour(timestamp) AS hour, count(*) AS frames, sum(total) AS vehicles,
           count_if(congestion_level = 'High') AS high_frames, count_if(congestion_level = 'Medium') AS medium_frames,
           count_if(congestion_level = 'Low') AS low_frames
    FROM current_frames GROUP BY ALL
)
SELECT camera_id, day, sum(frames)::BIGINT AS frames, sum(vehicles)::BIGINT AS vehicles,
       sum(high_frames)::BIGINT AS high_frames, sum(medium_frames)::BIGINT AS medium_frames, sum(low_frames)::BIGINT AS low_frames,
       arg_max(hour, vehicles * 100 - hour)::INTEGER AS peak_hour
FROM hourly GROUP BY camera_id, day
