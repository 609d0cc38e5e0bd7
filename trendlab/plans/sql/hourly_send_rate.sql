-- Published messages per hour of arrival; rate = messages / arrival span in the hour.
WITH kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k
  FROM track_keywords
),
posts AS (
  SELECT DISTINCT post_id, received_at, text
  FROM feed_posts
  WHERE lang = 'en' AND len(hashtags) > 0
),
published AS (
  SELECT * FROM posts
  WHERE EXISTS (SELECT 1 FROM kw WHERE kw.k <> '' AND contains(lower(posts.text), kw.k))
)
SELECT CAST(floor(epoch_us(received_at) / 3600000000) * 3600 AS BIGINT) AS hour_start,
       count(*) AS messages,
       CASE WHEN max(epoch_us(received_at)) > min(epoch_us(received_at))
            THEN count(*) / ((max(epoch_us(received_at)) - min(epoch_us(received_at))) / 1000000.0)
       END AS rate
FROM published
GROUP BY 1
