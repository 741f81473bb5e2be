-- Each post's text once, as the scoring statements expect it.
SELECT DISTINCT post_id AS id, text, '' AS rule_off FROM posts
