-- The archive holds every record of both topics once.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM topic_input
