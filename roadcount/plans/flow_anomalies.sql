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
    SELECT camera_id, date_trunc('hour', timestamp) AS hour_start, sum(total)::BIGINT AS vehicles
    FROM current_frames GROUP BY ALL
), stats AS (
    SELECT *, count(*) OVER g AS n, avg(vehicles) OVER g AS baseline_mean, stddev_pop(vehicles) OVER g AS baseline_std
    FROM hourly WINDOW g AS (PARTITION BY camera_id, hour(hour_start))
)
SELECT camera_id, hour_start, vehicles, baseline_mean::DOUBLE AS baseline_mean, baseline_std::DOUBLE AS baseline_std,
       ((vehicles - baseline_mean) / baseline_std)::DOUBLE AS z
FROM stats
WHERE n >= 7 AND baseline_std > 0 AND abs((vehicles - baseline_mean) / baseline_std) > 3
