SELECT line_id, received_at, try_cast(line ->> '$.id' AS BIGINT) AS post_id,
       epoch_ms(try_cast(line ->> '$.timestamp_ms' AS BIGINT)) AS ts,
       line ->> '$.lang' AS lang, line ->> '$.text' AS text,
       try_cast(line ->> '$.user.id' AS BIGINT) AS author_id,
       try_cast(line ->> '$.user.followers_count' AS BIGINT) AS followers,
       try_cast(line ->> '$.in_reply_to_status_id' AS BIGINT) AS reply_to,
       try_cast(line ->> '$.retweeted_status.id' AS BIGINT) AS repost_of
FROM {feed_lines}
WHERE kind = 'status'
