-- The posts that each two hashtags share, in both directions.
WITH uses AS {tag_uses}
SELECT a.tag, b.tag AS other, count(*) AS n_both
FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.tag <> b.tag
GROUP BY ALL
