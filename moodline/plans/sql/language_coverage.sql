SELECT term_id, lang, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY term_id) AS share,
       lang = 'en' AS monitored
FROM {term_posts}
JOIN (SELECT DISTINCT post_id, coalesce(nullif(lang, ''), 'und') AS lang FROM posts) USING (post_id)
GROUP BY term_id, lang
