WITH per_load AS (
    SELECT event_id, load_batch, sum(count) AS total FROM flow_facts GROUP BY ALL
), levels AS (
    SELECT event_id, count(DISTINCT congestion_level)::BIGINT AS levels FROM flow_facts GROUP BY ALL
)
SELECT p.event_id, count(*)::BIGINT AS loads, min(load_batch) AS first_batch, max(load_batch) AS last_batch,
       min(total) <> max(total) AS totals_differ, any_value(l.levels) AS levels
FROM per_load p JOIN levels l USING (event_id)
GROUP BY p.event_id HAVING count(*) >= 2
