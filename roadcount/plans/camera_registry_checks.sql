WITH current_cameras AS (
    SELECT * FROM camera_registry
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY load_batch DESC) = 1
), checks AS (
    SELECT camera_id, list_filter([
        CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude_missing' END,
        CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude_missing' END,
        CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) AND (latitude < -90 OR latitude > 90) THEN 'latitude_range' END,
        CASE WHEN longitude IS NOT NULL AND NOT isnan(longitude) AND (longitude < -180 OR longitude > 180) THEN 'longitude_range' END,
        CASE WHEN trim(coalesce(location, '')) = '' THEN 'location_blank' END,
        CASE WHEN location <> trim(location) THEN 'location_untrimmed' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM current_cameras
)
SELECT camera_id, issues FROM checks WHERE len(issues) > 0
