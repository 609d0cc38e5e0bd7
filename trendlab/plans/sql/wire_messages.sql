-- Every distinct post as key = decimal id, value = location || ' /TLOC/ ' || text.
SELECT DISTINCT post_id,
       CAST(post_id AS VARCHAR) AS key,
       (CASE WHEN s IS NULL OR s = '' THEN 'UNKNOWN' ELSE s END) || ' /TLOC/ ' || text AS value
FROM (
  SELECT post_id, text,
         regexp_replace(user_location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM feed_posts
)
