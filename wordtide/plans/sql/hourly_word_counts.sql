-- Word counts per UTC hour of posting over the counted messages.
WITH msgs AS (
  SELECT make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 3600000000) AS hour, content
  FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT hour, unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL)
SELECT hour, word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY ALL
