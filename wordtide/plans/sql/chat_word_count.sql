-- Word counts over created messages not written by the prod collector.
WITH msgs AS (
  SELECT content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL)
SELECT word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY word
