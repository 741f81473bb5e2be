WITH RECURSIVE once AS (SELECT DISTINCT post_id, author_id, repost_of FROM posts),
links AS MATERIALIZED (
    SELECT r.author_id AS source, o.author_id AS target,
           1 / count(*) OVER (PARTITION BY r.author_id) AS part
    FROM once r JOIN once o ON o.post_id = r.repost_of AND o.author_id <> r.author_id
), authors AS MATERIALIZED (
    SELECT author_id, count(*) OVER () AS n_authors,
           author_id NOT IN (SELECT source FROM links) AS dangling
    FROM (SELECT source AS author_id FROM links UNION SELECT target FROM links)
), ranks AS (
    SELECT *, 0 AS step, 1 / n_authors AS influence FROM authors
    UNION ALL
    SELECT author_id, n_authors, dangling, step + 1,
           0.15 / n_authors + 0.85 * (
               coalesce(inflow, 0) + sum(influence * dangling::INT) OVER () / n_authors
           )
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(influence * part) AS inflow
        FROM ranks JOIN links ON source = author_id
        GROUP BY target
    ) ON target = author_id
    WHERE step < 15
)
SELECT author_id, influence, (SELECT count(*) FROM links WHERE target = author_id) AS n_reposted,
       avg_sentiment
FROM ranks
LEFT JOIN (
    SELECT author_id, avg(sentiment) AS avg_sentiment FROM {english_posts} GROUP BY author_id
) USING (author_id)
WHERE step = 15
