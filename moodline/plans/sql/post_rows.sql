-- All rows of posts, with their times as UTC.
SELECT * REPLACE (
    make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at
)
FROM posts
