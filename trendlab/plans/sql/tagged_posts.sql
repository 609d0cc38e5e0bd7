-- Distinct feed posts with at least one hashtag entity, and their entity count.
SELECT DISTINCT post_id, CAST(len(hashtags) AS INTEGER) AS n_tags
FROM feed_posts
WHERE len(hashtags) > 0
