WITH RECURSIVE uses AS {tag_uses},
sizes AS (SELECT tag, count(*) AS n FROM uses GROUP BY tag),
links AS MATERIALIZED (
    SELECT p.tag, other
    FROM {tag_pairs} p JOIN sizes a ON a.tag = p.tag JOIN sizes b ON b.tag = other
    WHERE n_both >= 2 AND 50 * n_both >= a.n + b.n - n_both
), reach AS (
    SELECT tag, tag AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (tag) WHERE origin < other
), members AS (
    SELECT tag, min(origin) AS cluster_tag FROM reach GROUP BY tag
), moods AS (
    SELECT cluster_tag, count(*) AS n_posts, avg(sentiment) AS avg_sentiment
    FROM (SELECT DISTINCT cluster_tag, post_id, sentiment FROM uses JOIN members USING (tag))
    GROUP BY ALL
)
SELECT tag, cluster_tag, count(*) OVER (PARTITION BY cluster_tag) AS n_tags, n_posts, avg_sentiment
FROM members JOIN moods USING (cluster_tag)
