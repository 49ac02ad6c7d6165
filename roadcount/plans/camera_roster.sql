SELECT count(DISTINCT camera_id)::BIGINT AS camera_count, list_sort(list(DISTINCT camera_id)) AS camera_ids
FROM camera_registry
