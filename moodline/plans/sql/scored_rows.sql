-- All rows of posts, copies included, with their scores and distinct hashtags.
SELECT *, list_distinct(list_transform(
           regexp_extract_all(text, '(?:^|[^\pL\p{Nd}_])#([\pL\p{Nd}_]+)', 1), lambda t: lower(t)
       )) AS tags
FROM {post_rows} JOIN {score_sentiment} USING (post_id)
