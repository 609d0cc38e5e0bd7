-- Distinct English posts per hour of writing and tracked keyword found in the text.
WITH kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k
  FROM track_keywords
),
posts AS (SELECT DISTINCT post_id, created_at, text FROM feed_posts WHERE lang = 'en')
SELECT CAST(floor(epoch_us(p.created_at) / 3600000000) * 3600 AS BIGINT) AS hour_start,
       kw.k AS keyword,
       count(*) AS posts
FROM posts p JOIN kw ON kw.k <> '' AND contains(lower(p.text), kw.k)
GROUP BY 1, 2
