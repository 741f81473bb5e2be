-- Each rated post that has a text, once, with its compound.
SELECT * FROM {score_sentiment} JOIN post_labels USING (post_id)
WHERE polarity IS NOT NULL AND compound IS NOT NULL
