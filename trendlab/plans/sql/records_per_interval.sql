-- Distinct topic records per 15-second interval of broker time (window_end in epoch seconds).
SELECT CAST((floor(epoch_us(ts) / 15000000) + 1) * 15 AS BIGINT) AS window_end,
       count(*) AS messages
FROM (
  SELECT topic, shard, log_offset, min(broker_ts) AS ts
  FROM topic_messages
  GROUP BY topic, shard, log_offset
)
GROUP BY 1
