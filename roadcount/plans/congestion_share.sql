WITH by_level AS (
    SELECT camera_id, congestion_level, count(DISTINCT event_id)::BIGINT AS total_frames
    FROM flow_facts
    GROUP BY camera_id, congestion_level
), shares AS (
    SELECT *, round_even(100.0 * total_frames / sum(total_frames) OVER (PARTITION BY camera_id) * 100, 0) / 100 AS pct
    FROM by_level
)
SELECT camera_id, congestion_level, total_frames,
       regexp_replace(pct::DOUBLE::VARCHAR, '\.0$', '') || '%' AS percentage,
       row_number() OVER (ORDER BY camera_id, total_frames DESC, congestion_level)::INTEGER AS rank
FROM shares
