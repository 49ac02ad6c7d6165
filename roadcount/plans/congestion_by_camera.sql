SELECT camera_id, congestion_level, count(DISTINCT event_id)::BIGINT AS frame_count
FROM flow_facts
GROUP BY camera_id, congestion_level
