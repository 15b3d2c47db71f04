-- The curated rows of all accepted deliveries.
WITH {{delivery_tables}}
SELECT delivered_at, headed, labelled_lines.* EXCLUDE (line_id)
FROM labelled_lines JOIN runs USING (delivery_id)
WHERE delivery_id IN (SELECT delivery_id FROM ({{delivery_preflight}}) WHERE verdict = 'accepted')
