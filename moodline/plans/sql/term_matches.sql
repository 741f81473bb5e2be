-- Each English post once per term that it mentions, scored.
SELECT *, date_trunc('hour', ts) AS hour_start, ts::DATE AS utc_day
FROM {term_posts} JOIN {english_posts} USING (post_id)
