-- The ten most used words per channel, ties to the first word by code point.
WITH msgs AS (
  SELECT channel_id, content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT channel_id, unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL),
counts AS (SELECT channel_id, word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY ALL),
ranked AS (SELECT channel_id, word, word_count,
                  row_number() OVER (PARTITION BY channel_id ORDER BY word_count DESC, word) AS rank
           FROM counts)
SELECT channel_id, rank::INTEGER AS rank, word, word_count FROM ranked WHERE rank <= 10
