-- The ten words of each channel with the highest log-likelihood ratio against all other channels.
WITH msgs AS (
  SELECT channel_id, content FROM chat_events
  WHERE event_type = 'MESSAGE_CREATE'
    AND (author_id IS NULL OR author_id NOT IN (SELECT account_id FROM bots WHERE role = 'collector' AND deployment = 'prod'))),
words AS (SELECT channel_id, unnest(string_split(content, ' ')) AS word FROM msgs WHERE content IS NOT NULL),
counts AS (SELECT channel_id, word, count(*)::DOUBLE AS a FROM words WHERE word <> '' GROUP BY ALL),
parts AS (SELECT channel_id, word, a, sum(a) OVER (PARTITION BY word) - a AS b,
                 sum(a) OVER (PARTITION BY channel_id) AS c,
                 sum(a) OVER () - sum(a) OVER (PARTITION BY channel_id) AS d FROM counts),
scored AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                          + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
           FROM parts WHERE a * d > b * c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, word) AS rank FROM scored)
SELECT channel_id, rank::INTEGER AS rank, word, a::BIGINT AS word_count, score FROM ranked WHERE rank <= 10
