WITH current_images AS (
    SELECT * FROM image_registry
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY load_batch DESC) = 1
)
SELECT row_number() OVER (ORDER BY uploaded_at DESC, image_id)::INTEGER AS rank,
       image_id, filename, file_size_bytes, uploaded_at
FROM current_images
ORDER BY uploaded_at DESC, image_id
LIMIT 5
