WITH g AS (
    SELECT event_id, load_batch, count(*)::BIGINT AS n_rows, sum(count)::BIGINT AS total,
           list_sort(list(vehicle_type_id)) AS types,
           count(DISTINCT congestion_level) AS levels, min(congestion_level) AS level1,
           count(DISTINCT inference_time_ms) AS latencies, count(DISTINCT camera_id) AS cameras,
           count(DISTINCT image_id) AS images, count(DISTINCT timestamp) AS times
    FROM flow_facts GROUP BY event_id, load_batch
), checked AS (
    SELECT *, CASE
        WHEN n_rows <> 5 THEN 'row_count'
        WHEN types <> [1, 2, 3, 4, 5] THEN 'type_set'
        WHEN levels <> 1 THEN 'mixed_level'
        WHEN latencies <> 1 THEN 'mixed_latency'
        WHEN cameras <> 1 OR images <> 1 OR times <> 1 THEN 'mixed_frame'
        WHEN level1 <> CASE WHEN total >= 45 THEN 'High' WHEN total >= 15 THEN 'Medium' ELSE 'Low' END THEN 'level_mismatch'
    END AS issue
    FROM g
)
SELECT event_id, load_batch, n_rows, total, CASE WHEN levels = 1 THEN level1 END AS level, issue
FROM checked WHERE issue IS NOT NULL
