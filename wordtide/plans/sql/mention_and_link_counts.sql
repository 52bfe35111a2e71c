-- Per channel: counted messages, their words, user mentions and links.
SELECT channel_id, count(*)::BIGINT AS n_messages,
       sum(coalesce(len(regexp_extract_all(content, '[^ ]+')), 0))::BIGINT AS n_words,
       sum(coalesce(len(regexp_extract_all(content, '<@!?[0-9]+>')), 0))::BIGINT AS n_mentions,
       sum(coalesce(len(regexp_extract_all(content, 'https?://[^ ]+')), 0))::BIGINT AS n_links
FROM chat_events
WHERE event_type = 'MESSAGE_CREATE'
  AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))
GROUP BY channel_id
