-- The isotonic fit at a level is the greatest, over all starts up to it, of the least mean of a
-- range from that start to an end at or beyond the level.
WITH levels AS (
    SELECT *, sum(n) OVER up_to AS posts_so_far, sum(n_positive) OVER up_to AS positive_so_far
    FROM (
        SELECT round(compound * 10000)::INT AS compound_e4, count(*) AS n,
               count(*) FILTER (polarity = 1) AS n_positive
        FROM {rated_scores}
        WHERE fold = 'train'
        GROUP BY ALL
    )
    WINDOW up_to AS (ORDER BY compound_e4)
), ranges AS (
    SELECT b.compound_e4, b.n, b.n_positive, min(
               (b.positive_so_far - a.positive_so_far + a.n_positive)
               / (b.posts_so_far - a.posts_so_far + a.n)
           ) OVER (PARTITION BY a.compound_e4 ORDER BY b.compound_e4 DESC) AS least_mean
    FROM levels a JOIN levels b ON a.compound_e4 <= b.compound_e4
)
SELECT compound_e4, n, n_positive, max(least_mean) AS p_positive FROM ranges GROUP BY ALL
