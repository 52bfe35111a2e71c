-- The chat cloud: the 50 most counted words of the counted messages, fonts 18 to 72.
WITH msgs AS (
  SELECT content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL),
counts AS (SELECT word, count(*)::BIGINT AS metric FROM words
           WHERE word <> '' AND length(word) <= 256 GROUP BY word),
top AS (SELECT word, metric FROM counts ORDER BY metric DESC, word LIMIT 50)
SELECT word, metric,
       coalesce(18 + (54 * (metric - min(metric) OVER ())::DOUBLE)
                     / nullif(max(metric) OVER () - min(metric) OVER (), 0), 72) AS font_size
FROM top
