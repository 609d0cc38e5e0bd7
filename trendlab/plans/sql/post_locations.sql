-- Location of every distinct post: stripped of characters <= U+0020, 'UNKNOWN' when empty.
SELECT DISTINCT post_id,
       CASE WHEN s IS NULL OR s = '' THEN 'UNKNOWN' ELSE s END AS location
FROM (
  SELECT post_id, regexp_replace(user_location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM feed_posts
)
