WITH current_cameras AS (
    SELECT * FROM camera_registry
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY load_batch DESC) = 1
), current_images AS (
    SELECT * FROM image_registry
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY load_batch DESC) = 1
), catalog AS (
    SELECT i.image_id, i.uploaded_at, f.camera_id, c.location, f.congestion_level, sum(f.count)::BIGINT AS total_vehicles
    FROM current_images i
    JOIN flow_facts f ON i.image_id = f.image_id
    JOIN current_cameras c ON f.camera_id = c.camera_id
    GROUP BY i.image_id, i.filename, i.s3_uri, i.file_size_bytes, i.uploaded_at, f.camera_id, c.location, f.congestion_level
)
SELECT image_id, camera_id, congestion_level,
       camera_id || ' | ' || location || ' | ' || strftime(uploaded_at, '%Y-%m-%d %H:%M:%S')
       || ' (Xe đếm được: ' || total_vehicles::VARCHAR || ', Ùn tắc: ' || congestion_level || ')' AS label
FROM catalog
