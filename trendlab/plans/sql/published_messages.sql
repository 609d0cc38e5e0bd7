-- Messages of the ingest job: English posts with a hashtag entity mentioning a tracked keyword.
WITH kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k
  FROM track_keywords
),
posts AS (
  SELECT DISTINCT post_id, created_at, text,
         regexp_replace(user_location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM feed_posts
  WHERE lang = 'en' AND len(hashtags) > 0
)
SELECT post_id,
       CAST(post_id AS VARCHAR) AS key,
       (CASE WHEN s IS NULL OR s = '' THEN 'UNKNOWN' ELSE s END) || ' /TLOC/ ' || text AS value,
       created_at
FROM posts
WHERE EXISTS (SELECT 1 FROM kw WHERE kw.k <> '' AND contains(lower(posts.text), kw.k))
