WITH series AS {term_series},
lines AS (
    SELECT a.term_id, count(*) AS n_pairs,
           regr_intercept(b.avg_sentiment, a.avg_sentiment) AS intercept,
           regr_slope(b.avg_sentiment, a.avg_sentiment) AS slope
    FROM series a
    JOIN series b ON a.term_id = b.term_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
    HAVING n_pairs >= 12 AND max(a.avg_sentiment) - min(a.avg_sentiment) > 1e-9
)
SELECT lines.*, hour_start + INTERVAL 1 HOUR AS forecast_hour,
       least(greatest(intercept + slope * avg_sentiment, 0), 1) AS forecast
FROM lines JOIN series USING (term_id)
QUALIFY hour_start = max(hour_start) OVER (PARTITION BY term_id)
