-- Distinct feed posts whose language code is exactly 'en'.
SELECT DISTINCT post_id, created_at, lang, text
FROM feed_posts
WHERE lang = 'en'
