WITH used AS {english_posts}
SELECT r.post_id, p.post_id AS parent_id, (epoch_us(r.ts) - epoch_us(p.ts)) / 1e6 AS delay_seconds,
       r.sentiment, p.sentiment AS parent_sentiment,
       least(r.sentiment, p.sentiment) < 0.5 AND greatest(r.sentiment, p.sentiment) > 0.5 AS opposed
FROM used r JOIN used p ON p.post_id = r.reply_to AND p.post_id <> r.post_id
WHERE r.ts BETWEEN p.ts AND p.ts + INTERVAL 10 MINUTES
