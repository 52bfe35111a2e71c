-- Per word: occurrences in each counted message's latest edit minus those in its created text.
WITH created AS (
  SELECT message_id, arg_max(author_id, received_at) AS author_id, arg_max(content, received_at) AS content
  FROM chat_events WHERE event_type = 'MESSAGE_CREATE' GROUP BY message_id),
counted AS (
  SELECT * FROM created WHERE author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod')),
edits AS (
  SELECT message_id, max({'e': edited_at, 'r': received_at, 'c': content}).c AS content
  FROM chat_events WHERE event_type <> 'MESSAGE_CREATE' GROUP BY message_id),
pairs AS (SELECT c.message_id, c.content AS before, e.content AS after
          FROM counted c JOIN edits e USING (message_id)),
signed AS (
  SELECT unnest(string_split(before, ' ')) AS word, -1 AS d FROM pairs WHERE before IS NOT NULL
  UNION ALL
  SELECT unnest(string_split(after, ' ')) AS word, 1 AS d FROM pairs WHERE after IS NOT NULL)
SELECT word, sum(d)::BIGINT AS word_delta FROM signed WHERE word <> '' GROUP BY word HAVING sum(d) <> 0
