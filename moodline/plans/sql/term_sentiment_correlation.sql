WITH series AS (SELECT term_id, hour_start, avg_sentiment AS mean FROM {term_series})
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS n_hours,
       CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM series a JOIN series b ON a.hour_start = b.hour_start AND a.term_id < b.term_id
GROUP BY ALL
HAVING n_hours >= 12
