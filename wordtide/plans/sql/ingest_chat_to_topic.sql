-- Created messages not written by the prod collector, as UTF-8 payloads.
SELECT message_id, channel_id, encode(content) AS value FROM chat_events
WHERE event_type = 'MESSAGE_CREATE'
  AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))
