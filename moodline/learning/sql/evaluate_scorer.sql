SELECT *, n / sum(n) OVER (PARTITION BY band_pct, polarity) AS share_of_rated,
       n / sum(n) OVER (PARTITION BY band_pct, predicted) AS share_of_predicted
FROM (
    SELECT band_pct, polarity,
           CASE WHEN compound >= band_pct / 100 THEN 1 WHEN compound <= -band_pct / 100 THEN -1
                ELSE 0 END AS predicted,
           count(*) AS n
    FROM (SELECT *, unnest([5, 10, 20, 30, 50]) AS band_pct FROM {rated_scores})
    GROUP BY ALL
)
