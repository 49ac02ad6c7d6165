SELECT upload_key, count(*)::BIGINT AS attempts, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT image_data) = 1 AS same_payload
FROM uploads GROUP BY upload_key HAVING count(*) >= 2
