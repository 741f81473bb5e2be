WITH RECURSIVE pairs AS MATERIALIZED {tag_pairs},
own AS MATERIALIZED (
    SELECT tag, count(*) AS n, avg(sentiment) AS own_sentiment FROM {tag_uses} GROUP BY tag
), levels AS (
    SELECT tag, 0 AS step, own_sentiment AS x FROM own
    UNION ALL
    SELECT own.tag, step + 1, (n * own_sentiment + 5 * sum(n_both * x) / sum(n_both)) / (n + 5)
    FROM levels JOIN pairs ON other = levels.tag JOIN own ON own.tag = pairs.tag
    WHERE step < 10
    GROUP BY own.tag, step, n, own_sentiment
)
SELECT own.tag, n, (SELECT count(*) FROM pairs WHERE pairs.tag = own.tag) AS n_neighbours,
       own_sentiment, coalesce(x, own_sentiment) AS spread_sentiment
FROM own LEFT JOIN levels ON levels.tag = own.tag AND step = 10
