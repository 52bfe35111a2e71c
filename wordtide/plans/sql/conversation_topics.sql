-- Conversations, parted by over 30 silent minutes, with their five words of highest count times rarity.
WITH msgs AS (
  SELECT channel_id, created_at, content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
marked AS (SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY channel_id ORDER BY created_at)
                              > INTERVAL 30 MINUTE, true) AS is_first FROM msgs),
talk AS (SELECT *, max(CASE WHEN is_first THEN created_at END)
                   OVER (PARTITION BY channel_id ORDER BY created_at) AS started_at FROM marked),
sizes AS (SELECT channel_id, started_at, max(created_at) AS ended_at, count(*)::BIGINT AS n_messages FROM talk GROUP BY ALL),
words AS (SELECT channel_id, started_at, unnest(string_split(content, ' ')) AS word FROM talk WHERE content IS NOT NULL),
counts AS (SELECT channel_id, started_at, word, count(*)::BIGINT AS word_count FROM words WHERE word <> '' GROUP BY ALL),
scored AS (SELECT *, word_count * ln((SELECT count(*) FROM sizes)::DOUBLE / count(*) OVER (PARTITION BY word)) AS score FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id, started_at ORDER BY round(score, 9) DESC, word) AS rank FROM scored)
SELECT channel_id, started_at, ended_at, n_messages, rank::INTEGER AS rank, word, word_count, score
FROM ranked JOIN sizes USING (channel_id, started_at) WHERE rank <= 5
