-- Distinct posts whose lower-cased text contains a tracked keyword, with the keywords found.
WITH kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k
  FROM track_keywords
),
posts AS (SELECT DISTINCT post_id, text FROM feed_posts)
SELECT p.post_id, p.text, list_sort(list(kw.k)) AS matched
FROM posts p JOIN kw ON kw.k <> '' AND contains(lower(p.text), kw.k)
GROUP BY p.post_id, p.text
