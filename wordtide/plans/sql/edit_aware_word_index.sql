-- Word counts over the latest text of each message, created or edited, not written by the prod collector.
WITH events AS (
  SELECT message_id, coalesce(edited_at, created_at) AS written_at, received_at, content FROM chat_events
  WHERE author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod')),
latest AS (
  SELECT content, row_number() OVER (
    PARTITION BY message_id ORDER BY written_at DESC, received_at DESC, content DESC NULLS LAST) AS place FROM events),
words AS (SELECT unnest(string_split(content, ' ')) AS word FROM latest WHERE place = 1 AND content IS NOT NULL)
SELECT word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY word
