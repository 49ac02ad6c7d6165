SELECT image_id, run_at,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x = 2)) END::INTEGER AS car,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x = 3)) END::INTEGER AS motorcycle,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x = 5)) END::INTEGER AS bus,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x = 7)) END::INTEGER AS truck,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x = 0)) END::INTEGER AS pedestrian,
       CASE WHEN class_ids IS NOT NULL THEN len(list_filter(class_ids, lambda x: x IN (0, 2, 3, 5, 7))) END::INTEGER AS total,
       class_ids IS NULL AS failed
FROM detector_outputs
