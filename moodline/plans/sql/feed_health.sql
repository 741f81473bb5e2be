SELECT date_trunc('hour', l.received_at) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'broken') AS n_broken,
       count(*) FILTER (kind = 'status') AS n_statuses,
       count(*) FILTER (kind = 'delete') AS n_deletes,
       count(*) FILTER (kind = 'limit') AS n_limits,
       count(*) FILTER (kind = 'other') AS n_other,
       count(*) FILTER (s.lang = 'en') AS n_english, count(t.line_id) AS n_tracked
FROM {feed_lines} l
LEFT JOIN {source_posts} s ON s.line_id = l.line_id
LEFT JOIN {tracked_statuses} t ON t.line_id = l.line_id
GROUP BY ALL
