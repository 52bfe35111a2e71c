-- Offset range, record count and null payloads per topic partition.
WITH records AS (
  SELECT topic, "partition", "offset", value FROM topic_input
  UNION ALL
  SELECT topic, "partition", "offset", value FROM topic_changelog)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS n_records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values
FROM records GROUP BY ALL
