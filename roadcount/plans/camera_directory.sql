WITH current_cameras AS (
    SELECT * FROM camera_registry
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY load_batch DESC) = 1
)
SELECT camera_id, location, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM current_cameras
