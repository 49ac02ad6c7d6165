SELECT image_id, filename, s3_uri, file_size_bytes, mime_type, uploaded_at, load_batch
FROM image_registry
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY load_batch DESC) = 1
