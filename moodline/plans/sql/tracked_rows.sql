-- The dated rows about the default term, copies included, with their scores.
SELECT * FROM {scored_rows}
WHERE ts IS NOT NULL AND post_id IN (SELECT post_id FROM {filter_track})
