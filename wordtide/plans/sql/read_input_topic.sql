-- Every record of the chat input topic, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type
FROM topic_input WHERE topic = 'msg-in'
