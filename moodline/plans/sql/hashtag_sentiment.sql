SELECT tag, ts::DATE AS utc_day, count(*) AS n, count(DISTINCT author_id) AS n_authors,
       avg(sentiment) AS avg_sentiment
FROM {tag_uses}
WHERE ts IS NOT NULL
GROUP BY ALL
