-- Every chat event except those written by the prod collector account.
SELECT * FROM chat_events
WHERE author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod')
