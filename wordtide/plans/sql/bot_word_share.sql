-- Counted messages and words per author kind (bot, human, unknown) and the share of all words.
WITH msgs AS (
  SELECT CASE WHEN author_is_bot THEN 'bot' WHEN NOT author_is_bot THEN 'human' ELSE 'unknown' END AS author_kind,
         content
  FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
kinds AS (
  SELECT author_kind, count(*)::BIGINT AS n_messages,
         sum(coalesce(len(regexp_extract_all(content, '[^ ]+')), 0))::BIGINT AS n_words
  FROM msgs GROUP BY author_kind)
SELECT author_kind, n_messages, n_words, n_words / sum(n_words) OVER () AS share FROM kinds
