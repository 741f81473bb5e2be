WITH dated AS (
    SELECT term_id, utc_day, author_id, sentiment FROM {term_matches}
    WHERE ts IS NOT NULL AND author_id IS NOT NULL
), tones AS (
    SELECT term_id, utc_day, author_id, avg(sentiment) AS tone FROM dated GROUP BY ALL
), days AS (
    SELECT term_id, utc_day, count(DISTINCT author_id) AS n_authors, avg(sentiment) AS mean
    FROM dated GROUP BY ALL
)
SELECT term_id, utc_day, count(DISTINCT author_id) FILTER (tone IS NOT NULL) AS n_returning,
       n_authors - n_returning AS n_joined, count(DISTINCT author_id) - n_returning AS n_left,
       avg(sentiment) AS prior_sentiment, avg(coalesce(tone, sentiment)) AS same_voices_sentiment,
       mean AS avg_sentiment
FROM (SELECT * REPLACE (utc_day + 1 AS utc_day) FROM dated)
JOIN days USING (term_id, utc_day)
LEFT JOIN tones USING (term_id, utc_day, author_id)
GROUP BY term_id, utc_day, n_authors, mean
