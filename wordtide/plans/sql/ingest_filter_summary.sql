-- One outcome per chat event: edit, own_message, null_content or published.
SELECT CASE WHEN event_type <> 'MESSAGE_CREATE' THEN 'edit'
            WHEN author_id IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod') THEN 'own_message'
            WHEN content IS NULL THEN 'null_content'
            ELSE 'published' END AS outcome,
       count(*)::BIGINT AS n_events
FROM chat_events GROUP BY 1
