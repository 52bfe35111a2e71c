-- Per day, the ten words whose count rose most against the calendar day before.
WITH msgs AS (
  SELECT created_at::DATE AS day, content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT day, unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL),
counts AS (SELECT day, word, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY ALL),
rises AS (SELECT c.day, c.word, c.n AS word_count, coalesce(p.n, 0)::BIGINT AS previous_count
          FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.day = c.day - 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY word_count - previous_count DESC, word) AS rank
           FROM rises WHERE word_count > previous_count)
SELECT day, rank::INTEGER AS rank, word, word_count, previous_count FROM ranked WHERE rank <= 10
