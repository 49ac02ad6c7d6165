SELECT
    (SELECT count(DISTINCT image_id) FROM image_registry)::BIGINT AS total_images,
    (SELECT coalesce(sum(count), 0) FROM flow_facts)::BIGINT AS total_vehicles,
    (SELECT round_even(avg(inference_time_ms) * 10, 0) / 10 FROM flow_facts)::DOUBLE AS avg_inference
