-- Word counts after NFC normalisation, with the number of raw spellings merged.
WITH msgs AS (
  SELECT content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL),
counts AS (SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word)
SELECT nfc_normalize(word) AS word, sum(n)::BIGINT AS word_count, count(*)::BIGINT AS n_forms
FROM counts GROUP BY 1
