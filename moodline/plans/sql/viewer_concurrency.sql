WITH sessions AS (
    SELECT make_timestamp(epoch_us(connected_at)) AS came,
           make_timestamp(epoch_us(disconnected_at)) AS went
    FROM viewer_sessions
    WHERE disconnected_at IS NULL OR disconnected_at > connected_at
), changes AS (
    SELECT date_trunc('hour', ts) AS hour_start, *
    FROM (SELECT unnest([came, went]) AS ts, unnest([true, false]) AS connects FROM sessions)
    WHERE ts IS NOT NULL
), audiences AS (
    SELECT ts, count(came) AS viewers
    FROM (SELECT ts FROM changes UNION SELECT hour_start FROM changes)
    LEFT JOIN sessions ON came <= ts AND (went IS NULL OR ts < went)
    GROUP BY ts
)
SELECT hour_start, count(*) FILTER (connects) AS n_connects,
       count(*) FILTER (NOT connects) AS n_disconnects,
       max(greatest(now.viewers, opening.viewers)) AS peak_viewers,
       arg_max(now.viewers, changes.ts) AS closing_viewers
FROM changes
JOIN audiences now ON now.ts = changes.ts
JOIN audiences opening ON opening.ts = hour_start
GROUP BY hour_start
