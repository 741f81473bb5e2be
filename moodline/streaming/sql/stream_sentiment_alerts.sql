WITH states AS (
    SELECT *, coalesce(last_value(
               CASE WHEN score < 0.4 THEN true WHEN score >= 0.5 THEN false END IGNORE NULLS
           ) OVER in_order, false) AS alerting, row_number() OVER in_order AS point_no
    FROM (SELECT DISTINCT * FROM {valid_means})
    WINDOW in_order AS (PARTITION BY topic ORDER BY ts, partition_no, msg_offset)
), edges AS (
    SELECT *, alerting AND NOT lag(alerting, 1, false) OVER by_number AS opens,
           lead(ts) OVER by_number AS next_ts
    FROM states
    WINDOW by_number AS (PARTITION BY topic ORDER BY point_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic ORDER BY point_no) AS alert_no
    FROM edges
)
SELECT topic, alert_no, min(ts) AS opened_at, last(next_ts ORDER BY point_no) AS closed_at,
       count(*) AS n_points, min(score) AS low
FROM numbered
WHERE alerting
GROUP BY ALL
