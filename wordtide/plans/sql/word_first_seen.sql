-- Per word: the UTC day of its first counted posting, and its count.
WITH msgs AS (
  SELECT created_at, content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT created_at, unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL)
SELECT word, CAST(min(created_at) AT TIME ZONE 'UTC' AS DATE) AS first_day, count(*)::BIGINT AS word_count
FROM words WHERE word <> '' GROUP BY word
