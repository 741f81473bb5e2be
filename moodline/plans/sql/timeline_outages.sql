SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS gap_seconds
FROM (
    SELECT topic, ts AS silent_from, lead(ts) OVER (PARTITION BY topic ORDER BY ts) AS silent_until
    FROM {valid_means}
)
WHERE silent_until > silent_from + INTERVAL 10 SECONDS
