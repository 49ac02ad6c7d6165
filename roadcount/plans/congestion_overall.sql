WITH by_camera AS (
    SELECT camera_id, congestion_level, count(DISTINCT event_id) AS frame_count
    FROM flow_facts
    GROUP BY camera_id, congestion_level
)
SELECT congestion_level, sum(frame_count)::BIGINT AS frame_count
FROM by_camera
GROUP BY congestion_level
